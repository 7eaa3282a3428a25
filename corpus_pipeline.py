"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory
and ``docs`` is the full output of the previous stage. Every stage except the last returns only the
columns of the ``documents`` table, with ``n_chars`` updated when the text changes. Null and empty
texts pass through every stage and are packed as a single EOS token. Rows with a null id are never
treated as duplicates, and identical rows are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    corpus,
    jaccard_join,
    line_dedup,
    packing,
    secret_scan,
    toxicity,
)
from tillroll.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    scored_df = toxicity.train_and_score(docs, corpus.read_labels(spark, sf_dir))
    return scored_df.filter("predicted = 0").select(*corpus.DOCUMENT_SCHEMA)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line."""
    deduped_df = line_dedup.remove_repeated_lines(docs)
    return _recompute_n_chars(deduped_df.filter("n_removed = 0 or n_removed < n_lines"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs).select(*corpus.DOCUMENT_SCHEMA)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text. No documents are dropped."""
    model = secret_scan.train(secret_scan.generate_training_samples(docs))
    return _recompute_n_chars(secret_scan.redact_secrets(docs, model))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that assigns each document chunk a position in a 2,048-token sequence."""
    return packing.build_packing_plan(docs)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return docs.withColumn("n_chars", n_chars).select(*corpus.DOCUMENT_SCHEMA)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result to Parquet for the next stage.

    A stage's scratch tables are deleted as soon as its result is written.
    """
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/result"
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
