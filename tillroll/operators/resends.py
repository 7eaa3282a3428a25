"""Resent batches. Each resend is a full batch, and the latest supersedes all earlier deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import lookup_join


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the lines with the highest ``resend_no`` for each batch date."""
    latest = resends.groupBy("batch_date").agg(F.max("resend_no").alias("resend_no"))
    return lookup_join(resends, latest, ["batch_date", "resend_no"], "left_semi")


def get_current_lines(first_deliveries: DataFrame, resends: DataFrame) -> DataFrame:
    """Return each batch date's latest resend, or its first delivery if it was never resent."""
    resent_dates = resends.select("batch_date").distinct()
    never_resent = lookup_join(
        first_deliveries, resent_dates, ["batch_date"], "left_anti"
    )
    return never_resent.unionByName(get_latest_resends(resends).drop("resend_no"))
