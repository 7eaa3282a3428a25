"""Star schema whose fact table references dimensions only by unique, stable surrogate keys.

Business keys are not unique in the daily gold dimensions, so a plain join to them drops and
duplicates sales. Here every sale matches exactly one row per dimension, even with null keys.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.functions.dates import day_of_week
from tillroll.functions.money import line_total
from tillroll.operators.batches import split_into_date_ranges
from tillroll.operators.ordered import with_running_totals
from tillroll.operators.skew import lookup_join, popular_first_join
from tillroll.schema import DELIVERED_LINE_SCHEMA, build_schema
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.sources.layout import cluster_for_write
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.sources.versioned_table import VersionedTable

# Maps each surrogate key to its natural key columns.
NATURAL_KEYS = {
    "invoice_key": ["invoice_number", "invoice_date"],
    "customer_key": ["customer_id", "country"],
    "product_key": ["stock_code", "detail"],
}

# Join strategy for each dimension. Product descriptions are joined last on read and dropped first
# on load, so they are not carried through the other joins.
_JOIN_STRATEGIES = {
    "customer_key": popular_first_join,
    "invoice_key": lookup_join,
    "product_key": popular_first_join,
}


def dimension_table(lake: Lake, key: str) -> VersionedTable:
    """Return the append-only dimension table for a surrogate key in ``NATURAL_KEYS``.

    The table's note stores the last assigned surrogate key.
    """
    columns = {key: "bigint", **build_schema(*NATURAL_KEYS[key])}
    return lake.versioned(
        f"star/{key.removesuffix('_key')}s", columns, sort_by=NATURAL_KEYS[key]
    )


def fact_table(lake: Lake) -> PartitionedTable:
    measures = build_schema("quantity", "unit_price", "total_amount", "batch_date")
    return lake.partitioned(
        "star/sales", {**dict.fromkeys(NATURAL_KEYS, "bigint"), **measures}
    )


@scratch_scope()
def load_star(lake: Lake, lines: DataFrame, batch_dates: Collection[date] = ()) -> None:
    """Assign surrogate keys to new natural keys, then overwrite the batches in the fact table.

    Reloading a batch adds no dimension rows. Any date in ``batch_dates`` with no lines is cleared.
    """
    lookups = run_concurrently(
        lake.spark, lambda key: _assign_surrogate_keys(lake, lines, key), NATURAL_KEYS
    )
    facts = lines.select(*DELIVERED_LINE_SCHEMA)
    for (key, natural_key), lookup in reversed(
        list(zip(NATURAL_KEYS.items(), lookups, strict=True))
    ):
        facts = _JOIN_STRATEGIES[key](
            facts, lookup, natural_key, match_nulls=True, source=lines
        ).drop(*natural_key)
    facts = cluster_for_write(facts, "batch_date").withColumn(
        "total_amount", line_total()
    )
    fact_table(lake).replace(facts, batch_dates, clustered=True)


def _assign_surrogate_keys(lake: Lake, lines: DataFrame, key: str) -> DataFrame:
    """Insert new natural keys into the dimension; return the surrogate key lookup for ``lines``."""
    table = dimension_table(lake, key)
    natural_key = NATURAL_KEYS[key]
    incoming = materialize(lines.select(*natural_key).distinct())
    leading_col = F.col(natural_key[0])
    in_range = (
        leading_col.between(
            *incoming.agg(F.min(leading_col), F.max(leading_col)).first()
        )
        | leading_col.isNull()
    )
    existing = table.read(lambda df: df.filter(in_range))
    join_condition = [incoming[name].eqNullSafe(existing[name]) for name in natural_key]
    lookup = materialize(
        incoming.join(existing, join_condition, "left").select(incoming["*"], key)
    )

    unmatched = lookup.filter(F.col(key).isNull())
    last_key = int(table.note() or 0)
    if not (new_key_count := unmatched.count()):
        return lookup
    numbered = with_running_totals(
        unmatched, list(map(F.col, natural_key)), number=F.lit(1)
    )
    new_rows = materialize(
        numbered.select(*natural_key, (F.col("number") + last_key).alias(key))
    )
    table.merge(new_rows, note=str(last_key + new_key_count))
    return lookup.dropna(subset=[key]).union(new_rows)


def read_star(lake: Lake) -> DataFrame:
    """Join the fact table to its dimensions on surrogate keys, giving one row per loaded line."""
    joined = facts = fact_table(lake).read()
    for key, join_strategy in _JOIN_STRATEGIES.items():
        joined = join_strategy(
            joined, dimension_table(lake, key).read(), [key], source=facts
        )
    weekday = day_of_week("invoice_date").alias("day_of_week")
    return joined.select(*NATURAL_KEYS, *DELIVERED_LINE_SCHEMA, "total_amount", weekday)


def keyed_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches in two runs that overlap by one batch, and return the denormalised rows."""
    lake = Lake.temporary(spark)
    for batches in split_into_date_ranges(
        tables.user_purchase(spark, data_dir), 2, overlap=1
    ):
        load_star(lake, batches)
    return read_star(lake)
