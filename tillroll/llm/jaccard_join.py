"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Collapse exact duplicates to one representative, the document with the lowest id.
2. Assign documents to one bucket per band hash. Those that share no bucket are not candidates.
3. Split candidates into bounded-size blocks, keeping similar documents together. Replicate each
   document to the tiles (block pairs) formed by its own block and each block that may contain a
   match, so every candidate pair falls in exactly one tile.
4. Verify each tile in one task using the full n-gram sets. For each document, emit its link count
   and one document that it is connected to. Pairs are never written out.

This distributes a bucket of any size across many tasks without capping the number of candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus
from tillroll.llm.minhash import Banding, hash_ngrams, count_shared_ngrams
from tillroll.llm.workers import sizes_to_offsets, ship_library, slice_text_batches
from tillroll.operators.components import connected_components
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize

_NGRAMS_PER_BLOCK = 400_000


def cluster_by_similarity(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    *,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_texts: int = 400,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_links`` and ``class_id``, the lowest id in its cluster.

    Two documents are linked if the Jaccard similarity of their word ``n``-gram sets is at least
    ``threshold``, and clusters are the connected components. LSH finds a pair at the threshold
    with probability ``recall``, and more similar pairs with higher probability. Every link is
    verified.

    A text with fewer than ``n`` words is a single n-gram. A null or empty text has no n-grams and
    no links. Rows with a null id are dropped, and for duplicate ids the text with the lowest
    digest is used. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = corpus.select_id_and_text(docs).filter("doc_id is not null")
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    signatures = materialize(
        _compute_signatures(texts, n, Banding.for_recall(threshold, recall, max_hashes))
    )

    digests = signatures.groupBy("doc_id").agg(
        F.expr("min(digest) filter (where size > 0) as digest")
    )
    digests = materialize(digests)
    unique_docs = materialize(
        digests.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    candidates = _find_candidates(
        signatures.join(unique_docs, ["doc_id", "digest"]), block_texts
    )
    matches = materialize(
        _verify_candidates(texts.join(candidates, ["doc_id", "digest"]), threshold, n)
    )

    link_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
    clusters_by_digest = (
        unique_docs.join(link_counts, "doc_id", "left")
        .join(_min_id_per_component(matches.select("doc_id", "root")), "doc_id", "left")
        .select(
            "digest",
            F.coalesce("least", "doc_id").alias("class_id"),
            F.expr("coalesce(links, 0) + copies - 1 as n_links"),
        )
    )
    return lookup_join(digests, clusters_by_digest, ["digest"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Rows sharing an id are kept or dropped together. Rows with a null id or no words are kept.
    """
    duplicates = cluster_by_similarity(docs, threshold, n).filter("doc_id != class_id")
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti").select(
        docs["*"]
    )


def _compute_signatures(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ngram_hashes, sizes = hash_ngrams(batch["text"], n)
            band_hashes = banding.hashes(ngram_hashes, sizes[sizes > 0]).ravel()
            buckets = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes > 0) * banding.bands, band_hashes
            )
            keys = batch.select(["doc_id", "digest"])
            yield keys.append_column("size", pa.array(sizes)).append_column(
                "buckets", buckets
            )

    return texts.mapInArrow(
        hash_batches, "doc_id long, digest binary, size long, buckets array<long>"
    )


def _find_candidates(signatures: DataFrame, block_texts: int) -> DataFrame:
    """Return documents that share a bucket, each with its ``block`` and candidate groups.

    Documents are grouped by the lowest id in any of their buckets. ``home`` is a document's own
    group, and ``homes`` lists the groups it shares a bucket with. Documents in the same group are
    likely to share buckets, and each group is split into as many blocks as needed. A large bucket
    spans few groups because its minimum id is lower than nearly all ids in its members' other
    buckets.
    """
    signatures = materialize(signatures)
    doc_buckets = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_buckets = shared_buckets.filter("first < last").drop("last")
    collisions = materialize(lookup_join(doc_buckets, shared_buckets, ["bucket"]))

    group_keys = collisions.groupBy("doc_id").agg(F.min("first").alias("first"))
    candidates = materialize(
        signatures.drop("buckets").join(group_keys, "doc_id").distinct()
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_texts, F.sum("size") / _NGRAMS_PER_BLOCK)
    )
    groups = candidates.groupBy("first").agg(
        F.struct("first", n_blocks.alias("blocks")).alias("home")
    )
    assignments = lookup_join(candidates, groups, ["first"])

    by_bucket = collisions.join(assignments.select("doc_id", "home"), "doc_id").groupBy(
        "bucket"
    )
    candidate_groups = (
        lookup_join(
            collisions, by_bucket.agg(F.collect_set("home").alias("homes")), ["bucket"]
        )
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("homes"))).alias("homes"))
    )
    block_id = F.xxhash64("first", F.pmod(F.xxhash64("doc_id"), "home.blocks")).alias(
        "block"
    )
    return assignments.join(candidate_groups, "doc_id").select(
        "doc_id", "digest", "copies", block_id, "homes"
    )


def _verify_candidates(candidates: DataFrame, threshold: float, n: int) -> DataFrame:
    """Verify candidates by exact Jaccard similarity.

    For each document and tile with matches, return the number of linked documents (including
    their exact duplicates) and the ``root`` of the document's component within the tile.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids, blocks, copies = (
            tile[name].to_numpy() for name in ("doc_id", "block", "copies")
        )
        intersection = count_shared_ngrams(tile["text"].combine_chunks(), n)
        union = (
            np.add.outer(intersection.diagonal(), intersection.diagonal())
            - intersection
        )
        adjacency = (
            intersection * min_similarity.denominator
            >= union * min_similarity.numerator
        )
        exclusion_keys = ids if key[0] == key[1] else blocks
        adjacency &= np.not_equal.outer(exclusion_keys, exclusion_keys)
        result = {
            "doc_id": ids,
            "links": adjacency @ copies,
            "root": ids[_find_component_roots(adjacency)],
        }
        return pa.table(result).filter(adjacency.any(axis=1))

    replicated = (
        candidates.dropDuplicates(["doc_id", "digest"])
        .select("doc_id", "text", "copies", "block", F.inline("homes"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("partner", F.xxhash64("first", "number"))
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiles = replicated.withColumns(tile_keys).groupBy(*tile_keys)
    return tiles.applyInArrow(verify_tile, "doc_id long, links long, root long")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, for a small graph."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]


def _min_id_per_component(edges: DataFrame) -> DataFrame:
    components = materialize(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(components, min_ids, ["component"]).selectExpr(
        "node as doc_id", "least"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using word 5-grams and a 0.8 threshold."""
    return cluster_by_similarity(corpus.read_documents(spark, data_dir))
