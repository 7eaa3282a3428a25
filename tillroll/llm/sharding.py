"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

A bucket holds the documents whose hashes share a prefix, and splits on the next bit only while it
exceeds the size limit. A bucket's id is a 1 bit followed by its prefix, so the whole corpus is
bucket 1 and bucket ``n`` splits into ``2n`` and ``2n + 1``. When the corpus grows, shards still
within the limit keep their id and their documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import fits_broadcast
from tillroll.llm import corpus
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize, create_scratch_folder

MAX_SHARD_BYTES = 64 * 1024 * 1024

_HASH_BITS = 62
_SPARE_BITS = 4
_BITS_PER_PASS = 12


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add each document's ``shard``, with its prefix length ``depth`` and size ``shard_bytes``.

    Size is measured in UTF-8 bytes of text; null text counts as zero. The hash covers both id and
    text, so null ids, duplicate ids and duplicate texts do not cause skew. A shard exceeds the
    limit only if it cannot be split: it holds just one oversized text or duplicates of one row.
    All rows and columns are preserved, except that columns with the three new names are replaced.
    """
    sizes = _compute_doc_sizes(docs)
    buckets = _build_shard_directory(sizes, max_bytes)
    depths = sorted(buckets.agg(F.collect_set("depth")).first()[0]) or [0]

    def join_directory(df: DataFrame) -> DataFrame:
        # The directory is prefix-free, so exactly one of these prefixes matches.
        prefixes = F.array(*(_bucket(F.col("address"), depth) for depth in depths))
        return lookup_join(
            df.withColumn("shard", F.explode(prefixes)), buckets, ["shard"]
        )

    hashed = docs.select(F.struct("*").alias("row"), _hash_address().alias("address"))
    if fits_broadcast(buckets):
        assigned = join_directory(hashed)
    else:
        # Resolve addresses first so the text is shuffled once instead of once per depth.
        assigned = lookup_join(
            hashed, join_directory(sizes.select("address").distinct()), ["address"]
        )
    doc_columns = (
        F.col("row")[name].alias(name) for name in docs.drop(*buckets.columns).columns
    )
    return assigned.select(*doc_columns, *buckets.columns)


def directory(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return the ``shard``, ``depth`` and ``shard_bytes`` of every non-empty bucket."""
    return _build_shard_directory(_compute_doc_sizes(docs), max_bytes)


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    size = F.octet_length(corpus.text_or_empty()).cast("long")
    return materialize(
        docs.select(_hash_address().alias("address"), size.alias("bytes"))
    )


def _build_shard_directory(pending: DataFrame, max_bytes: int) -> DataFrame:
    """Build the shard directory in passes, each covering several more hash bits.

    A pass computes slot sizes at its maximum depth and rolls them up to each shorter prefix. Only
    documents in slots that are still oversized are read by the next pass.
    """
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + _SPARE_BITS
    resolved = []
    while True:
        max_depth = min(max_depth, _HASH_BITS)
        pending = pending.withColumn("slot", _bucket(F.col("address"), max_depth))
        slots = materialize(
            _assign_slot_buckets(pending, min_depth, max_depth, max_bytes)
        )
        resolved.append(slots.filter("shard is not null").drop("slot").distinct())
        oversized = slots.filter("shard is null").select("slot")
        if oversized.isEmpty():
            return materialize(reduce(DataFrame.union, resolved))
        pending = materialize(lookup_join(pending, oversized, ["slot"], "left_semi"))
        min_depth = max_depth + 1
        max_depth = max_depth + _BITS_PER_PASS


def _assign_slot_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that fits the limit or cannot split; null if none."""
    aggs = [
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    ranges = sizes.withColumns({"low": F.col("address"), "high": F.col("address")})
    prefixes = (
        F.struct(
            F.shiftright("slot", max_depth - depth).alias("shard"),
            F.lit(depth).alias("depth"),
        )
        for depth in range(min_depth, max_depth + 1)
    )
    slots = materialize(ranges.groupBy("slot").agg(*aggs)).select(
        "*", F.inline(F.array(*prefixes))
    )
    eligible = (
        slots.groupBy("shard")
        .agg(*aggs)
        .filter((F.col("bytes") <= max_bytes) | (F.col("low") == F.col("high")))
        .select("shard", F.col("bytes").alias("shard_bytes"))
    )
    candidates = lookup_join(
        slots.select("slot", "shard", "depth"), eligible, ["shard"], "left"
    )
    bucket = F.when(
        F.col("shard_bytes").isNotNull(), F.struct("shard", "depth", "shard_bytes")
    )
    return (
        candidates.groupBy("slot")
        .agg(F.min(bucket).alias("bucket"))
        .select("slot", "bucket.*")
    )


def _hash_address() -> Column:
    """Return the document's bucket id at the maximum depth."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - _HASH_BITS
    )
    return bits.bitwiseOR(1 << _HASH_BITS)


def _bucket(address: Column, depth: int) -> Column:
    return F.shiftright(address, _HASH_BITS - depth)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per ``shard=<n>`` partition to a new directory and read it back."""
    assigned = assign_shards(docs, max_bytes)
    by_shard = assigned.repartition("shard").sortWithinPartitions("shard", "doc_id")
    by_shard.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of at most 64 MiB and return a manifest of their contents."""
    stored = write_shards(
        corpus.read_documents(spark, data_dir),
        f"{create_scratch_folder(spark, 'shards')}/documents",
    )
    return stored.select(
        "doc_id",
        "shard",
        "depth",
        F.substr(F.bin("shard"), F.lit(2)).alias("prefix"),
        F.octet_length(corpus.text_or_empty()).cast("long").alias("n_bytes"),
        "shard_bytes",
    )
