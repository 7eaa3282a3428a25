"""Read and write CSV folders with headers using Spark's built-in CSV data source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Escape quotes by doubling them, and preserve whitespace and microseconds. Spark's defaults would
# escape with backslashes, trim strings and truncate timestamps to milliseconds.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

_NULL_MARKER = r"\N"

# Multiline CSV files are not splittable on read, so cap the number of records per file.
_RECORDS_PER_LOSSLESS_FILE = 500_000


def read_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a CSV file or folder, taking column names from the header and inferring types.

    Schema inference needs an extra pass over the data and can be lossy: ``00123`` becomes the
    number 123. For files written with Spark's defaults, pass a backslash as ``escape``.
    """
    return spark.read.options(**_DIALECT | options).csv(path, inferSchema=True)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Read the output of ``write_csv``, applying the schema by column position."""
    return spark.read.schema(schema).options(**_DIALECT | options).csv(path)


def write_csv(
    df: DataFrame, path: str, *, single_file: bool = False, **options
) -> None:
    """Overwrite the folder with CSV files that each have a header.

    Tasks write in parallel unless ``single_file`` is set, in which case one task writes one file.
    """
    if single_file:
        df = df.repartition(1)
        options = options | {"maxRecordsPerFile": 0}
    df.write.mode("overwrite").options(**_DIALECT | _TIME_FORMATS | options).csv(path)


def write_lossless(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    r"""Write like ``write_csv``, ensuring every value round-trips through ``read_lossless``.

    Null is written as ``\N``. Spark reads that as null even when quoted, so the literal strings
    ``\N``, ``\\N`` and so on are escaped with an extra backslash. Other strings are unchanged.
    """
    escaped_df = _transform_null_marker_strings(
        df, lambda col: F.regexp_replace(col, r"^(\\+N)\z", r"\\$1")
    )
    options = {
        "nullValue": _NULL_MARKER,
        "maxRecordsPerFile": _RECORDS_PER_LOSSLESS_FILE,
    }
    write_csv(escaped_df, path, single_file=single_file, quoteAll=True, **options)


def read_lossless(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_lossless``, failing on records that do not match the schema."""
    options = {
        "nullValue": _NULL_MARKER,
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    df = read_csv(spark, path, schema, **options)
    return _transform_null_marker_strings(
        df, lambda col: F.regexp_replace(col, r"^\\(\\+N)\z", "$1")
    )


def _transform_null_marker_strings(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    def transform_column(name: str) -> Column:
        col = F.col("`" + name.replace("`", "``") + "`")
        return F.when(col.endswith(_NULL_MARKER), transform(col)).otherwise(col)

    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform_column(name) for name in string_columns})
