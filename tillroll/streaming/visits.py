"""Sessionize each customer's lines into shopping visits, split at gaps of more than 30 minutes.

Spark's ``session_window`` either needs a watermark, which would drop late lines, or rewrites every
visit on every trigger. Instead, new lines are merged into the stored visits within the session gap.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import earliest_time, time_bucket
from tillroll.functions.money import revenue
from tillroll.operators.skew import lookup_join
from tillroll.schema import MONEY_TYPE
from tillroll.scratch import materialize
from tillroll.sources.lake import Lake
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming import runner
from tillroll.streaming.replay import replay_purchases

SESSION_GAP_MINUTES = 30

_REQUIRED_COLUMNS = ("customer_id", "invoice_date", "quantity", "unit_price")
VISIT_SCHEMA = {
    "customer_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "line_count": "bigint",
    "revenue": MONEY_TYPE,
}


def visits_table(lake: Lake) -> VersionedTable:
    """Return the visits table, sorted by end time. Its commit note is the last applied batch ID."""
    layout = {
        "key": ["customer_id", "started_at"],
        "sort_by": ["ended_at", "customer_id"],
    }
    return lake.versioned("summaries/visits", VISIT_SCHEMA, **layout)


def maintain_visits(
    lines: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Maintain visits for each known customer. A late line may extend a visit or merge two."""
    table = visits_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.note() != str(batch_id):
            _merge_partial_visits(
                table,
                materialize(_aggregate_partial_visits(batch_df), lake.spark),
                batch_id,
            )

    valid_lines = lines.dropna(subset=["customer_id", "invoice_date"])
    return runner.start(
        valid_lines.select(*_REQUIRED_COLUMNS),
        lake,
        "visits",
        process_batch,
        every=every,
    )


def _aggregate_partial_visits(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines by customer and 30-minute bucket; each group belongs to a single visit.

    This limits even the busiest customer to 48 rows per day in the downstream window function.
    """
    bucket = time_bucket("invoice_date", SESSION_GAP_MINUTES)
    partial_visits = lines.groupBy("customer_id", bucket).agg(
        F.min("invoice_date").alias("started_at"),
        F.max("invoice_date").alias("ended_at"),
        F.count("*").alias("line_count"),
        revenue().alias("revenue"),
    )
    return partial_visits.select(*VISIT_SCHEMA)


def _merge_partial_visits(
    table: VersionedTable, partial_visits: DataFrame, batch_id: int
) -> None:
    gap = F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES))
    cutoffs = partial_visits.groupBy("customer_id").agg(
        (F.min("started_at") - gap).alias("reach")
    )
    is_recent = F.col("ended_at") >= earliest_time(partial_visits, "started_at") - gap

    def filter_merge_candidates(visits: DataFrame) -> DataFrame:
        # A visit's end time never decreases, so filtering first cannot expose a stale version.
        candidates = lookup_join(visits.filter(is_recent), cutoffs, ["customer_id"])
        return candidates.filter("ended_at >= reach")

    stored_visits = table.read(filter_merge_candidates).withColumn(
        "is_stored", F.lit(True)
    )
    intervals = stored_visits.union(
        partial_visits.withColumn("is_stored", F.lit(False))
    )

    window = Window.partitionBy("customer_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = (F.col("started_at") <= max_previous_end + gap).eqNullSafe(True)
    with_starts = intervals.withColumn(
        "opens_at", F.when(~is_same_visit, F.col("started_at"))
    )
    intervals = materialize(
        with_starts.withColumn("visit_start", F.max("opens_at").over(window))
    )

    visits = intervals.groupBy(
        "customer_id", F.col("visit_start").alias("started_at")
    ).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("line_count").alias("line_count"),
        revenue("revenue").alias("revenue"),
        F.bool_and("is_stored").alias("is_unchanged"),
    )
    superseded = intervals.filter(
        F.col("is_stored") & (F.col("started_at") != F.col("visit_start"))
    )
    changes = visits.filter(~F.col("is_unchanged")).unionByName(
        superseded, allowMissingColumns=True
    )
    table.merge(changes, withdraw=F.col("is_stored"), note=str(batch_id))


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered lines, with restarts, and return every customer's visits."""
    return visits_table(
        replay_purchases(spark, data_dir, maintain_visits, _REQUIRED_COLUMNS)
    ).read()
