"""Rule-based quality filtering: remove non-prose lines, then flag documents with little text left.

Runs as a single projection of built-in expressions, without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus
from tillroll.llm.arrays import let, total

# Whitespace other than the space character, and symbols that are rare in prose.
_OTHER_WHITESPACE = "\t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

_SENTENCE_END_PATTERN = r"""[.!?…。！？:;]["'”’»)\]]*"""
_MENU_SEPARATORS = ("|", " > ", " » ", " › ", " · ", " • ")

# Navigation links that make up a whole line, and common website boilerplate.
_NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "skip to main content",
)
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "is licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_WINDOW_WORDS = 5


@dataclass(frozen=True)
class Thresholds:
    """Quality rule thresholds. Shares are percentages, and a share exactly at the limit passes."""

    min_words: int = 10
    max_repeated_share: int = 20
    max_lost_share: int = 50
    max_symbol_share: int = 10
    short_line_chars: int = 40
    longest_menu_item_chars: int = 25
    longest_notice_chars: int = 200


def clean_lines(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    A non-blank line is removed by the first of these rules that it fails:

    - navigation: it is a delimited list of short items, or just a common link label;
    - boilerplate: it is a short legal, cookie or placeholder notice;
    - punctuation: it has too many symbols and exclamation marks, or no sentence terminator. A
      short line must end with the terminator; a longer line may have trailing text.

    ``n_<rule>_lines`` counts the removed lines and ``lost_chars`` their non-whitespace characters.
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in repeated 5-grams) are computed on the original text.
    ``base_failed`` flags documents with too few words or too many repeated words. ``kept`` is true
    unless that flag is set or too many characters are removed.

    Rows are evaluated independently, regardless of id. A null text is treated as empty and is not
    ``kept``. All rows and columns are preserved, except that the added columns replace any with the
    same names.
    """
    text = corpus.text_or_empty()
    stats_df = docs.select(
        F.struct("*").alias("row"),
        let(_words(text), _compute_word_stats).alias("words"),
        let(
            F.split(text, "\n"), lambda lines: _apply_line_rules(lines, thresholds)
        ).alias("lines"),
        _count_chars(text, _SYMBOLS).cast("long").alias("n_symbols"),
    )
    n_words = F.col("words.count")
    word_chars = F.col("words.chars")
    is_repetitive = (
        100 * F.col("words.repeated") > thresholds.max_repeated_share * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    within_loss_limit = (
        100 * F.col("lines.lost_chars") <= thresholds.max_lost_share * word_chars
    )
    new_columns = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": F.col("n_symbols"),
        "n_repeat_words": F.col("words.repeated"),
        "base_failed": base_failed,
        "kept": ~base_failed & within_loss_limit,
        **{
            name: F.col("lines")[name]
            for name in stats_df.schema["lines"].dataType.names
        },
    }
    return stats_df.select(
        *(F.col("row")[name].alias(name) for name in docs.drop(*new_columns).columns),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def _count_chars(text: Column, ascii_characters: str) -> Column:
    stripped = text
    for character in ascii_characters:
        stripped = F.replace(stripped, F.lit(character))
    return F.octet_length(text) - F.octet_length(stripped)


def _words(text: Column) -> Column:
    for character in _OTHER_WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _compute_word_stats(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
    )
    n_repeated = F.when(
        F.size(words) > _WINDOW_WORDS, let(ngrams, _count_words_in_repeats)
    ).otherwise(0)
    return F.struct(
        F.size(words).cast("long").alias("count"),
        F.length(F.array_join(words, "")).cast("long").alias("chars"),
        n_repeated.alias("repeated"),
    )


def _count_words_in_repeats(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have none and skip the sort."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)["window"]
            next_ngram = F.get(sorted_ngrams, i + 1)["window"]
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        deltas = F.transform(
            positions, lambda position, i: position - F.get(positions, i - 1)
        )
        return total(deltas, lambda delta: F.least(delta, F.lit(_WINDOW_WORDS)))

    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("place"))
    )
    return F.when(
        F.size(F.array_distinct(ngrams)) < F.size(ngrams),
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_positions),
            count_covered_words,
        ),
    ).otherwise(0)


def _apply_line_rules(lines: Column, thresholds: Thresholds) -> Column:
    def label_line(line: Column) -> Column:
        failed_rule = let(
            corpus.trimmed(line),
            lambda trimmed: _first_failed_rule(trimmed, thresholds),
        )
        return F.struct(line.alias("line"), failed_rule.alias("fault"))

    def count_duplicates(non_blank_lines: Column) -> Column:
        return (
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long")

    def summarize(labeled_lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return F.size(F.filter(labeled_lines, lambda x: x["fault"] == rule)).cast(
                "long"
            )

        removed_lines = F.filter(labeled_lines, lambda x: x["fault"].isNotNull())[
            "line"
        ]
        kept_lines = F.filter(labeled_lines, lambda x: x["fault"].isNull())["line"]
        non_blank_lines = F.filter(lines, lambda x: corpus.trimmed(x) != "")
        return F.struct(
            let(non_blank_lines, count_duplicates).alias("n_dup_lines"),
            count_failures("navigation").alias("n_navigation_lines"),
            count_failures("boilerplate").alias("n_boilerplate_lines"),
            count_failures("punctuation").alias("n_punctuation_lines"),
            total(removed_lines, _count_word_chars).alias("lost_chars"),
            F.array_join(kept_lines, "\n").alias("clean_text"),
        )

    return let(F.transform(lines, label_line), summarize)


def _count_word_chars(line: Column) -> Column:
    return F.length(line) - _count_chars(line, " " + _OTHER_WHITESPACE)


def _first_failed_rule(line: Column, thresholds: Thresholds) -> Column:
    """Return the name of the first rule that a trimmed line fails, or null if it passes all."""
    length = F.length(line)
    menu_text = line
    for separator in _MENU_SEPARATORS:
        menu_text = F.replace(menu_text, F.lit(separator), F.lit("\n"))
    is_menu = let(
        _count_chars(menu_text, "\n") + 1,
        lambda n_items: (n_items >= 3)
        & (length <= n_items * thresholds.longest_menu_item_chars),
    )
    is_short = length <= thresholds.short_line_chars
    is_link = is_short & F.lower(F.btrim(line, F.lit(" .…»>"))).isin(*_NAVIGATION_LINES)
    boilerplate_pattern = "|".join(rf"\Q{phrase}\E" for phrase in _BOILERPLATE_PHRASES)
    is_boilerplate = (length <= thresholds.longest_notice_chars) & F.lower(line).rlike(
        boilerplate_pattern
    )
    is_noisy = _count_chars(line, _SYMBOLS + "!") * 100.0 > length * float(
        thresholds.max_symbol_share
    )
    has_sentence_end = F.when(
        is_short, line.rlike(rf"{_SENTENCE_END_PATTERN}\z")
    ).otherwise(line.rlike(rf"{_SENTENCE_END_PATTERN}(\s|\z)|。"))
    return (
        F.when(line == "", F.lit(None))
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~has_sentence_end, "punctuation")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and the SHA-256 of its cleaned text."""
    return clean_lines(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )
