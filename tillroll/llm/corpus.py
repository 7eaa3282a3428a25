"""Access to corpus tables (stored as ``<data_dir>/<name>.parquet``) and tokenizer files."""

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import Columns, to_ddl

DOCUMENT_SCHEMA: Columns = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_INLINE_WHITESPACE = " \t\v\f\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(DOCUMENT_SCHEMA)).parquet(
        f"{data_dir}/documents.parquet"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, which has one ``embedding`` per ``vec_id``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return a file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def trimmed(line: Column) -> Column:
    """Trim whitespace. Most lines are unpadded and skip ``btrim``, which decodes the whole line."""
    is_padded = reduce(
        or_, map(line.endswith, _INLINE_WHITESPACE), F.ascii(line) <= ord(" ")
    )
    return F.when(is_padded, F.btrim(line, F.lit(_INLINE_WHITESPACE))).otherwise(line)


def select_id_and_text(df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with operators' own columns."""
    return df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
