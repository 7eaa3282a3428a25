"""Evaluate both consistency rules on a stream to detect conflicts across batch dates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.consistency import (
    RULES,
    VIOLATION_SCHEMA,
    ConsistencyRule,
    is_violation,
)
from tillroll.sources.lake import Lake
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming import runner
from tillroll.streaming.novelty import deduplicate_stream
from tillroll.streaming.replay import replay_purchases

_KEY = ["check_name", "key_value"]


def open_violations_table(lake: Lake) -> VersionedTable:
    return lake.versioned("quality/open_violations", VIOLATION_SCHEMA, key=_KEY)


def track_violations(
    lines: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of keys that do not have exactly one distinct non-null value.

    A key with only null values is reported, then removed once its value arrives. State holds one
    entry per key-value pair and a count per key, so a micro-batch's cost is proportional to its
    size and a key's values are never collected into a single state entry.
    """
    checks = lines.withColumn(
        "check_name", F.explode(F.lit([rule.name for rule in RULES]))
    )

    def mask_by_rule(rule: ConsistencyRule, column: str) -> Column:
        return F.when(F.col("check_name") == rule.name, F.col(column)).alias(column)

    key = F.coalesce(*(mask_by_rule(rule, rule.key) for rule in RULES)).alias(
        "key_value"
    )
    pairs = checks.select(
        "check_name", key, *(mask_by_rule(rule, rule.value) for rule in RULES)
    )
    has_value = reduce(or_, (F.col(rule.value).isNotNull() for rule in RULES))
    counts = (
        deduplicate_stream(pairs)
        .groupBy(*_KEY)
        .agg(
            F.count_if(has_value).alias("distinct_values"),
            F.bool_or(~has_value).alias("came_with_null"),
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A valid key can have an earlier violation to delete only if it once had a null value.
        changes = batch_df.filter(is_violation() | F.col("came_with_null"))
        open_violations_table(lake).merge(changes, withdraw=~is_violation())

    return runner.start(
        counts, lake, "violations", process_batch, every=every, large_state=True
    )


def stream_quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered lines, with restarts, and return the open violations."""
    columns = [name for rule in RULES for name in (rule.key, rule.value)]
    lake = replay_purchases(spark, data_dir, track_violations, columns)
    return open_violations_table(lake).read()
