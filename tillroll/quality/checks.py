"""Consistency checks: one timestamp per invoice and one description per stock code."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.functions.dates import calendar_day
from tillroll.functions.money import sum_or_zero
from tillroll.operators.consistency import (
    ONE_DETAIL_PER_CODE,
    ONE_TIME_PER_INVOICE,
    RULES,
    VIOLATION_SCHEMA,
    ConsistencyRule,
)
from tillroll.operators.skew import lookup_join
from tillroll.schema import DELIVERED_LINE_SCHEMA
from tillroll.scratch import materialize
from tillroll.sources.lake import Lake
from tillroll.sources.layout import small_tasks
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.sources.tables import user_purchase

_MAX_TYPO_EDIT_DISTANCE = 2


def invoices_with_several_times(lines: DataFrame) -> DataFrame:
    """Find invoices without exactly one distinct ``invoice_date``, at microsecond precision."""
    violations = ONE_TIME_PER_INVOICE.violations(lines)
    return violations.withColumnRenamed("distinct_values", "unique_dates")


def invoices_on_several_days(lines: DataFrame) -> DataFrame:
    """Find invoices without exactly one calendar day, and report their first and last day."""
    rule = ConsistencyRule("invoice_day", key="invoice_number", value="day")
    lines_with_day = lines.withColumn("day", calendar_day("invoice_date"))
    violations = rule.violations(
        lines_with_day, first_day=F.min("day"), last_day=F.max("day")
    )
    return violations.withColumnRenamed("distinct_values", "unique_days")


def codes_with_several_details(lines: DataFrame) -> DataFrame:
    """Find stock codes that do not have exactly one description."""
    violations = ONE_DETAIL_PER_CODE.violations(lines)
    return violations.withColumnRenamed("distinct_values", "unique_details")


def triage_details(lines: DataFrame) -> DataFrame:
    """Classify descriptions that differ from their stock code's most common one, to guide repair.

    ``kind`` is ``format`` if only case and spacing differ, ``typo`` if the edit distance after
    normalising those is one or two, and ``different`` otherwise.
    """
    non_null_lines = lines.dropna(subset=["stock_code", "detail"])
    detail_counts = materialize(
        non_null_lines.groupBy("stock_code", "detail").agg(
            F.count("*").alias("line_count")
        )
    )
    most_common = F.min(F.struct(-F.col("line_count"), "detail"))["detail"]
    main_details = detail_counts.groupBy("stock_code").agg(
        most_common.alias("main_detail")
    )
    conflicts = lookup_join(detail_counts, main_details, ["stock_code"]).filter(
        "detail != main_detail"
    )

    def normalize_text(column: str) -> Column:
        return F.regexp_replace(F.trim(F.lower(column)), " +", " ")

    edit_distance = F.levenshtein(
        normalize_text("detail"), normalize_text("main_detail"), _MAX_TYPO_EDIT_DISTANCE
    )
    conflict_type = (
        F.when(edit_distance == 0, "format")
        .when(edit_distance > 0, "typo")
        .otherwise("different")
    )
    return conflicts.select(
        "stock_code", "detail", "main_detail", "line_count", conflict_type.alias("kind")
    )


def violations_table(lake: Lake) -> PartitionedTable:
    """Return the table of keys that violate a consistency rule within a single batch."""
    return lake.partitioned(
        "quality/violations", {**VIOLATION_SCHEMA, "batch_date": "date"}
    )


def score_batches(
    lake: Lake, lines: DataFrame, batch_dates: Collection[date] = ()
) -> DataFrame:
    """Store each batch's violations and return its violation, duplicate and suspect line counts.

    Any date in ``batch_dates`` with no lines is an empty batch; its stored violations are cleared.
    """
    with small_tasks(lines):
        line_counts, violations = run_concurrently(
            lake.spark,
            materialize,
            [_count_suspect_lines(lines), _find_violations_by_batch(lines)],
        )
    scored_dates = [day for (day,) in line_counts.select("batch_date").collect()]
    violations_table(lake).replace(violations, {*scored_dates, *batch_dates})

    violation_counts = violations.groupBy("batch_date").agg(
        F.count_if(F.col("check_name") == ONE_TIME_PER_INVOICE.name).alias(
            "date_violations"
        ),
        F.count_if(F.col("check_name") == ONE_DETAIL_PER_CODE.name).alias(
            "detail_violations"
        ),
    )
    return line_counts.join(violation_counts, "batch_date", "left").fillna(0)


def _count_suspect_lines(lines: DataFrame) -> DataFrame:
    conditions = {
        "guest_lines": F.col("customer_id").isNull(),
        "return_lines": F.col("quantity") < 0,
        "free_lines": F.col("unit_price") == 0,
        "unvalued_lines": F.col("quantity").isNull() | F.col("unit_price").isNull(),
    }
    row_count = F.col("count")
    distinct_lines = lines.groupBy(*DELIVERED_LINE_SCHEMA).count()
    return distinct_lines.groupBy("batch_date").agg(
        F.sum(row_count).alias("line_count"),
        F.sum(row_count - 1).alias("repeated_lines"),
        *(
            sum_or_zero(F.when(condition, row_count)).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _find_violations_by_batch(lines: DataFrame) -> DataFrame:
    def find_violations(rule: ConsistencyRule) -> DataFrame:
        violating_keys = rule.violations(lines, within=("batch_date",))
        return violating_keys.withColumnRenamed(rule.key, "key_value").withColumn(
            "check_name", F.lit(rule.name)
        )

    return reduce(DataFrame.union, map(find_violations, RULES))


def invoice_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices without exactly one timestamp across all delivered batches."""
    return invoices_with_several_times(user_purchase(spark, data_dir))


def invoice_day_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices without exactly one calendar day across all delivered batches."""
    return invoices_on_several_days(user_purchase(spark, data_dir))


def stock_detail_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes without exactly one description across all delivered batches."""
    return codes_with_several_details(user_purchase(spark, data_dir))


def detail_conflict_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the conflicting descriptions across all delivered batches."""
    return triage_details(user_purchase(spark, data_dir))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics computed independently for each delivered batch."""
    return score_batches(Lake.temporary(spark), user_purchase(spark, data_dir))
