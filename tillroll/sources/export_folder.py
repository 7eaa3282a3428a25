"""Read history exports, each a CSV file with a header or a folder of such part files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.landing import entry_name, is_first_split
from tillroll.sources.layout import limit_listing_parallelism

_MIN_ROW_ID = -(2**63)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all export lines as ``export_name`` and ``raw_line``, with ordering columns.

    An export's lines are ordered by ``part``, ``block`` and ``line_id``, and within each part the
    header has the lowest ``line_id``. The IDs depend on how Spark splits the files, so materialize
    the result before using them in more than one job.
    """
    offset = F.when(is_first_split(), _MIN_ROW_ID).otherwise(0)
    encoded_name = F.replace(entry_name(spark, folder), F.lit("+"), F.lit("%2B"))
    with limit_listing_parallelism(spark):
        lines_df = spark.read.text(folder, recursiveFileLookup=True)
    return lines_df.select(
        F.url_decode(encoded_name).alias("export_name"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.monotonically_increasing_id() + offset).alias("line_id"),
        F.col("value").alias("raw_line"),
    )
