"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.clustering import with_clusters
from tillroll.operators.purchases import compute_rfm
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase


def segment_customers(lines: DataFrame, segments: int = 5) -> DataFrame:
    """Assign each buyer a ``segment``, numbered in ascending order of typical spend.

    The RFM features are heavily skewed, so they are log-transformed and standardised first.
    """
    rfm = compute_rfm(lines)
    rfm = materialize(
        rfm.withColumn("recency_days", F.greatest("recency_days", F.lit(0)))
    )
    log_features = [F.log1p(name) for name in ("recency_days", "frequency", "spend")]
    stats = rfm.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    return with_clusters(rfm, scaled_features, segments, "segment")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all buyers into five segments."""
    return segment_customers(user_purchase(spark, data_dir))
