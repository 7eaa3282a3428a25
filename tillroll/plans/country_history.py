"""Customer country history, stored as validity periods (SCD Type 2).

A late-arriving line can split an existing period, and the result depends on observations that the
period alone does not capture. Each batch's observations are therefore stored alongside the periods.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_constant, earliest_time
from tillroll.operators.batches import split_into_date_ranges, collect_batch_dates
from tillroll.operators.ordered import with_nearest_value
from tillroll.operators.skew import lookup_join
from tillroll.schema import build_schema
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.sources.versioned_table import VersionedTable

_CUSTOMER_KEY = ["customer_id"]
_OBSERVATION_SCHEMA = build_schema(
    "customer_id", "invoice_date", "country", "batch_date"
)
PERIOD_SCHEMA = {
    "customer_id": "bigint",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "country": "string",
    "is_current": "boolean",
}


def periods_table(lake: Lake) -> VersionedTable:
    key = [*_CUSTOMER_KEY, "valid_from"]
    return lake.versioned(
        "dimensions/country_periods", PERIOD_SCHEMA, key=key, sort_by=key
    )


def _observations_table(lake: Lake) -> VersionedTable:
    """Return the observations table, sorted by time so updates skip data older than their input."""
    layout = {
        "key": list(_OBSERVATION_SCHEMA),
        "sort_by": ["invoice_date", *_CUSTOMER_KEY],
    }
    return lake.versioned("dimensions/country_sightings", _OBSERVATION_SCHEMA, **layout)


def build_country_periods(observations_df: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive observations in the same country into one period.

    ``valid_to`` is the start of the next period, or null for the current one. If several countries
    share a timestamp, the one that sorts first is used.
    """
    deduplicated_df = observations_df.groupBy(
        *_CUSTOMER_KEY, F.col("invoice_date").alias("valid_from")
    ).agg(F.min("country").alias("country"))
    lagged_df = with_nearest_value(
        deduplicated_df, _CUSTOMER_KEY, "valid_from", "country", "before"
    )
    changes_df = lagged_df.filter(~F.col("country").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    changes_df = materialize(changes_df).withColumn("moved_at", F.col("valid_from"))
    periods_df = with_nearest_value(
        changes_df, _CUSTOMER_KEY, "valid_from", "moved_at", "valid_to", later=True
    )
    return periods_df.withColumn("is_current", F.col("valid_to").isNull()).select(
        *PERIOD_SCHEMA
    )


@scratch_scope()
def update_country_history(
    lake: Lake, lines: DataFrame, batch_dates: Collection[date] = ()
) -> None:
    """Merge complete batches into the history, replacing earlier data for the same batch dates.

    Each customer's periods are recomputed from their earliest new or deleted observation onward.
    A date in ``batch_dates`` with no lines is treated as an empty batch. The update is idempotent,
    so recover from a failed run by applying the same batches again.
    """
    observations = _observations_table(lake)
    periods = periods_table(lake)
    incoming_df = materialize(lines.select(*_OBSERVATION_SCHEMA).distinct())
    changes_df = incoming_df.dropna().withColumn("gone", F.lit(False))
    is_replaced = F.col("batch_date").isin(
        *map(date_constant, collect_batch_dates(incoming_df, batch_dates))
    )
    if observations.exists():
        replaced_df = observations.read(lambda df: df.filter(is_replaced))
        combined_df = changes_df.union(replaced_df.withColumn("gone", F.lit(True)))
        changes_df = materialize(
            combined_df.groupBy(*_OBSERVATION_SCHEMA).agg(
                F.bool_and("gone").alias("gone")
            )
        )
    if periods.exists():
        period_changes_df = _compute_period_changes(
            periods, observations, changes_df, is_replaced
        )
        periods.merge(period_changes_df, withdraw=F.col("gone"))
    else:
        periods.replace(build_country_periods(changes_df))
    observations.merge(changes_df, withdraw=F.col("gone"))


def _compute_period_changes(
    periods: VersionedTable,
    observations: VersionedTable,
    changes_df: DataFrame,
    is_replaced: Column,
) -> DataFrame:
    """Return the recomputed periods, plus obsolete stored periods flagged ``gone`` for deletion."""
    earliest_df = materialize(
        changes_df.groupBy(*_CUSTOMER_KEY).agg(F.min("invoice_date").alias("since"))
    )

    def with_since(df: DataFrame) -> DataFrame:
        return lookup_join(df, earliest_df, _CUSTOMER_KEY)

    since = F.col("since")
    observed_at = F.col("invoice_date")
    is_recent = (observed_at >= earliest_time(earliest_df, "since")) & ~is_replaced
    later_df = observations.read(
        lambda df: with_since(df.filter(is_recent)).filter(observed_at >= since)
    )
    affected_df = with_since(
        periods.read_keys(earliest_df.select(*_CUSTOMER_KEY))
    ).filter(F.col("is_current") | (F.col("valid_to") >= since))
    # Seed with the period in effect just before the first change, so older observations aren't needed.
    seed_df = affected_df.filter(F.col("valid_from") < since).select(
        *_CUSTOMER_KEY, "valid_from", "country"
    )
    active_df = (
        changes_df.filter("NOT gone").drop("gone").union(later_df).drop("batch_date")
    )
    recomputed_df = materialize(build_country_periods(active_df.union(seed_df)))

    deleted_df = affected_df.join(
        recomputed_df, list(periods.key), "left_anti"
    ).withColumn("gone", F.lit(True))
    return recomputed_df.unionByName(deleted_df, allowMissingColumns=True)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the periods from the earlier batches, merge in the later ones, and return the table."""
    lake = Lake.temporary(spark)
    for batches_df in split_into_date_ranges(tables.user_purchase(spark, data_dir), 2):
        update_country_history(lake, batches_df)
    return periods_table(lake).read()
