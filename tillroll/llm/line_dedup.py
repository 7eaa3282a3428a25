"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so each document is reduced to its spans of repeated
lines, and identical spans are deduplicated before their suffixes are sorted. Runs with the same
prefix then fall in one longest common prefix (LCP) interval, whose earliest occurrence is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import corpus
from tillroll.llm.arrays import let
from tillroll.llm.suffix_array import build_suffix_array, with_lcp_intervals
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "edition"]


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, long_line_chars: int = 20
) -> DataFrame:
    """Remove runs of lines from ``text`` that also start earlier in the corpus.

    A run must have at least ``min_lines`` lines or be a single line of at least ``long_line_chars``
    characters, so a lone brace or "Yes." is kept. Occurrences are ordered by document id, then by
    line position. Lines are trimmed and compared by 128-bit fingerprint. Blank lines do not break
    a run and are never removed.

    Adds ``n_lines`` (non-blank lines), ``n_removed`` and ``longest_repeat`` (the length of the
    longest run that also occurs elsewhere). Null or empty texts and rows with a null id are left
    unchanged. Duplicate rows count as one document, and different texts with the same id are
    ordered by hash. All rows and columns are preserved, except that the added columns replace any
    with the same names.
    """
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("edition"),
        "text",
        F.struct(*(docs[f"`{name}`"] for name in docs.drop("text").columns)).alias(
            "rest"
        ),
    )
    spans = _find_repeated_spans(
        keyed_docs.filter("doc_id is not null"), long_line_chars
    )
    removals = (
        _find_removal_positions(spans, min_lines)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.flatten(F.collect_list("removed")).alias("removed"),
            F.max("repeat").alias("repeat"),
        )
    )

    def apply_removals(lines: Column) -> Column:
        def build_result(non_blank_indices: Column) -> Column:
            removed_indices = F.transform(
                "removed", lambda position: non_blank_indices[position]
            )
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )
            text = F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")
            return F.struct(
                F.coalesce(text, "text").alias("text"),
                F.size(non_blank_indices).alias("lines"),
            )

        line_indices = F.transform(
            lines, lambda line, i: F.when(corpus.trimmed(line) != "", i)
        )
        return let(F.array_compact(line_indices), build_result)

    cleaned = keyed_docs.join(removals, _DOCUMENT_KEY, "left").withColumn(
        "clean", let(F.split(corpus.text_or_empty(), "\n"), apply_removals)
    )
    new_columns = {
        "n_lines": F.col("clean.lines"),
        "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)),
        "longest_repeat": F.coalesce("repeat", F.lit(0)),
    }
    input_columns = docs.drop(*new_columns).columns
    return cleaned.select(
        *(
            F.col("clean" if name == "text" else "rest")[name].alias(name)
            for name in input_columns
        ),
        *(value.cast("long").alias(name) for name, value in new_columns.items()),
    )


def _find_repeated_spans(docs: DataFrame, long_line_chars: int) -> DataFrame:
    """Return each contiguous span of repeated lines with its ``origin`` and line ids (``symbols``).

    Long lines get odd ids.
    """

    def fingerprint_line(line: Column, position: Column) -> Column:
        return F.struct(
            position.alias("position"),
            F.xxhash64(line).alias("high"),
            F.xxhash64(F.lit(1), line).alias("low"),
            (F.substring(line, long_line_chars, 1) != "").cast("long").alias("is_long"),
        )

    non_blank_lines = F.array_remove(
        F.transform(F.split("text", "\n"), corpus.trimmed), ""
    )
    hashed = docs.select(
        *_DOCUMENT_KEY, F.transform(non_blank_lines, fingerprint_line).alias("lines")
    )
    # With plain inline, Spark would hash every line again just to check that the array is non-empty.
    lines = materialize(
        hashed.distinct().select(*_DOCUMENT_KEY, F.inline_outer("lines")).dropna()
    )
    line_id = 2 * F.monotonically_increasing_id() + F.col("is_long")
    repeated_line_ids = materialize(
        lines.groupBy("high", "low", "is_long")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("high", "low")
        .select("high", "low", line_id.alias("symbol"))
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("position")
    symbols = F.sort_array(F.collect_list(F.struct("position", "symbol")))["symbol"]
    return materialize(
        lookup_join(lines, repeated_line_ids, ["high", "low"])
        .withColumn("stretch", F.col("position") - F.row_number().over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(F.min("position").alias("start"), symbols.alias("symbols"))
        .select(F.struct(*_DOCUMENT_KEY, "start").alias("origin"), "symbols")
        .withColumn("digest", F.unhex(F.md5(F.col("symbols").cast("string"))))
    )


def _find_removal_positions(spans: DataFrame, min_lines: int) -> DataFrame:
    """Return each span's document key, ``removed`` line positions and longest ``repeat``."""
    # Assign ids in corpus order, so that a smaller (sequence, offset) means an earlier line.
    distinct_spans = materialize(
        spans.groupBy("digest", "symbols")
        .agg(F.min("origin").alias("origin"), F.count("*").alias("copies"))
        .orderBy("origin")
        .withColumn("sequence", F.monotonically_increasing_id())
    )
    span_length = F.size("symbols")
    longest_repeat = F.when(F.col("copies") > 1, span_length).otherwise(F.col("lcp"))
    spans_with_runs = distinct_spans.join(
        _find_duplicate_runs(distinct_spans, min_lines), "sequence", "left"
    )
    first_span_removals = spans_with_runs.select(
        "origin", "offsets", longest_repeat.alias("repeat")
    )
    removable_offsets = F.transform(
        "symbols",
        lambda symbol, offset: F.when(
            (span_length >= min_lines) | (symbol % 2 == 1), offset
        ),
    )
    first_occurrences = distinct_spans.filter("copies > 1").select(
        "digest", F.col("origin").alias("first")
    )
    duplicate_span_removals = (
        lookup_join(spans, first_occurrences, ["digest"])
        .filter("origin != first")
        .select("origin", F.array_compact(removable_offsets), span_length)
    )
    removed_positions = F.transform(
        "offsets", lambda offset: F.col("origin.start") + offset
    )
    return first_span_removals.union(duplicate_span_removals).select(
        "origin.*", removed_positions.alias("removed"), "repeat"
    )


def _find_duplicate_runs(sequences: DataFrame, min_lines: int) -> DataFrame:
    """Return each sequence's ``offsets`` in runs that also start earlier, and its maximum ``lcp``."""
    suffixes = build_suffix_array(sequences)
    depths = F.when(F.col("symbol") % 2 == 1, F.lit(sorted({1, min_lines})))
    depths = F.explode(depths.otherwise(F.lit([min_lines])))
    runs = materialize(with_lcp_intervals(suffixes.withColumn("depth", depths)))

    run_start = F.struct("sequence", "offset")
    first_occurrences = (
        runs.groupBy("depth", "interval")
        .agg(F.min(run_start).alias("earliest"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    run_offsets = F.sequence("offset", F.col("offset") + F.col("depth") - 1).alias(
        "offsets"
    )
    duplicate_runs = lookup_join(runs, first_occurrences, ["depth", "interval"]).filter(
        run_start > F.col("earliest")
    )
    matches = suffixes.filter("lcp > 0").select(
        F.explode(F.array("sequence", "other_sequence")).alias("sequence"), "lcp"
    )
    return (
        duplicate_runs.select("sequence", run_offsets)
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("sequence")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("offsets"))).alias("offsets"),
            F.max("lcp").alias("lcp"),
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-deduplicated text and deduplication statistics."""
    cleaned = remove_repeated_lines(corpus.read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "longest_repeat", "text")
