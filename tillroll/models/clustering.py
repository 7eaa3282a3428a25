"""K-means clustering over scalar DataFrame columns."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDING_DIGITS = 6
_POINTS_PER_TASK = 20_000
# With a few outliers, Spark's default of two init steps can yield fewer than k initial centroids.
_SEEDING_PASSES = 5


def with_clusters(
    df: DataFrame,
    features: Sequence[Column],
    num_clusters: int,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add each row's cluster id, numbered from 0 in order of the centroids' last feature.

    Duplicate points are collapsed into one training point weighted by their count. Fewer than
    ``num_clusters`` clusters are produced if there are not enough distinct points.
    """
    point = F.array(
        *(
            F.rint(value * 10**_ROUNDING_DIGITS) / 10**_ROUNDING_DIGITS
            for value in features
        )
    )
    weighted = df.groupBy(point.alias("_point")).count()
    num_distinct = weighted.count()
    if num_distinct < 2:
        return df.withColumn(output_col, F.lit(0))
    kmeans = KMeans(
        featuresCol="_point",
        weightCol="count",
        predictionCol=output_col,
        k=min(num_clusters, num_distinct),
        initSteps=_SEEDING_PASSES,
        tol=0.01,
        seed=seed,
    )
    # Initialisation samples by row position, so fix the order to be independent of input layout.
    num_partitions = ceil(num_distinct / _POINTS_PER_TASK)
    ordered = weighted.repartition(num_partitions, "_point").sortWithinPartitions(
        "_point"
    )
    model = kmeans.fit(ordered.withColumn("_point", array_to_vector("_point")))
    points = df.withColumn("_point", array_to_vector(point))
    centroids = model.clusterCenters()
    sorted_ids = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    id_mapping = F.lit([sorted_ids.index(cluster) for cluster in range(len(centroids))])
    return (
        model.transform(points)
        .withColumn(output_col, id_mapping[F.col(output_col)])
        .drop("_point")
    )
