"""Timeliness checks for uploads, late-arriving lines and daily batch volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import is_blank
from tillroll.functions.dates import calendar_day
from tillroll.functions.money import revenue
from tillroll.sources.archive import UploadArchive, arrival_sort_key
from tillroll.sources.landing import batch_date_of
from tillroll.sources.tables import user_purchase


def audit_uploads(archive: UploadArchive) -> DataFrame:
    """Return each upload's record counts, delay and status (current, superseded or stray)."""
    records = (
        archive.lines.filter(~is_blank("raw_line"))
        .groupBy("upload_id", "raw_line")
        .count()
    )
    counts = records.groupBy("upload_id").agg(
        F.sum("count").alias("record_count"), F.count("*").alias("distinct_records")
    )
    latest = archive.uploads.groupBy("file_name").agg(
        F.max(arrival_sort_key()).alias("last")
    )
    batch_date = batch_date_of(F.col("file_name"))
    status = (
        F.when(batch_date.isNull(), "stray")
        .when(arrival_sort_key() == F.col("last"), "current")
        .otherwise("superseded")
    )
    uploads = archive.uploads.join(latest, "file_name").join(
        counts, "upload_id", "left"
    )
    return uploads.fillna(0, ["record_count", "distinct_records"]).select(
        "upload_id",
        "file_name",
        batch_date.alias("batch_date"),
        status.alias("status"),
        "record_count",
        "distinct_records",
        F.datediff(calendar_day("landed_at"), batch_date).alias("days_late"),
    )


def delivery_delays(lines: DataFrame) -> DataFrame:
    """Return line count, revenue and cumulative share of lines by days from sale to delivery."""
    delay = F.datediff("batch_date", calendar_day("invoice_date")).alias("delay_days")
    delays = lines.groupBy(delay).agg(
        F.count("*").alias("line_count"), revenue().alias("revenue")
    )
    # The window input has only one row per delay. Undated lines are excluded from the shares.
    is_dated = F.col("delay_days").isNotNull()
    w = Window.partitionBy(is_dated)
    share = F.sum("line_count").over(w.orderBy("delay_days")) / F.sum(
        "line_count"
    ).over(w)
    return delays.withColumn("arrived_share", F.when(is_dated, share))


def volume_alerts(
    lines: DataFrame, *, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare each calendar date's line count with the median for that weekday in earlier weeks.

    A date is ``missing`` if it has no lines, and ``high`` or ``low`` if its count is more than
    ``factor`` times above or below the median.
    """
    counts = lines.groupBy("batch_date").agg(F.count("*").alias("line_count"))
    date_range = counts.agg(
        F.sequence(F.min("batch_date"), F.max("batch_date")).alias("dates")
    )
    calendar = date_range.select(F.explode("dates").alias("batch_date"))
    daily_counts = calendar.join(counts, "batch_date", "left").fillna(0, "line_count")

    weekday_window = Window.partitionBy(F.dayofweek("batch_date")).orderBy("batch_date")
    median = F.percentile("line_count", 0.5).over(
        weekday_window.rowsBetween(-weeks, -1)
    )
    count = F.col("line_count")
    baseline = F.col("baseline")
    status = (
        F.when(count == 0, "missing")
        .when(count > baseline * factor, "high")
        .when(count * factor < baseline, "low")
        .otherwise("ok")
    )
    return daily_counts.withColumn("baseline", median).withColumn("status", status)


def landing_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived upload is current, superseded or misnamed."""
    return audit_uploads(UploadArchive.open(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delays of all delivered lines to show when a day's data is complete."""
    return delivery_delays(user_purchase(spark, data_dir))


def batch_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that are missing, or unusually large or small for their weekday."""
    return volume_alerts(user_purchase(spark, data_dir))
