"""Detect credentials in text using regex patterns and a token randomness score.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A long token is flagged if it is much more likely under the first.
Scanning is a single projection of built-in expressions and needs no shuffle.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus
from tillroll.llm.arrays import let, running_totals

# Patterns for password or token assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_SECRET_KINDS = ("assign", "access", "hex", "random")

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"

# Common words in source code identifiers and URLs.
_CODE_WORDS = """
    abstract access account action adapter address admin api application array article async
    attribute auth backup base buffer build builder button cache callback category check class
    client code column command component configuration connection container content context
    controller count create current customer data database date default delete description
    development directory document download element email enable environment error event exception
    export factory field file filter find format function get group handler header home http image
    implementation import index input insert instance interface item java json key language length
    library link list listener load local location login main manager map max media message method
    min model module name network new next node notification number object open options order output
    package page parameter parser path payment policy process product profile project property
    provider public python query queue read record reference register release remove report
    repository request resource response result row schema search security select server service
    session set settings size source src start state static status storage stream string style
    support system table target template test text thread time timeout transaction type update
    upload url user utils validation value version view widget width window with worker write
""".split()

_SPAN_TYPE = "struct<start: long, rank: int, end: long, value_start: long>"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each character bigram."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio, skipping characters outside the alphabet."""
        lookup = F.from_json(F.lit(str(list(self.log_ratios))), "array<double>")
        return F.aggregate(
            _char_bigram_ids(token),
            F.lit(0.0),
            lambda acc, bigram: acc + lookup[bigram],
        )


def train(samples: DataFrame) -> RandomnessModel:
    """Fit a model from the bigram counts of ``sample`` by ``is_secret``, ignoring rows with nulls.

    Only the counts are collected to the driver: two per pair of the alphabet's 66 characters.
    """
    bigrams = samples.select(
        "is_secret", F.explode(_char_bigram_ids(F.col("sample"))).alias("step")
    ).dropna()
    counts = {
        (row[0], row[1]): row[2]
        for row in bigrams.groupBy(*bigrams.columns).count().collect()
    }
    size = len(_ALPHABET)

    def log_probs(is_secret: bool, prev: int) -> list[float]:
        smoothed = [
            counts.get((is_secret, prev * size + curr), 0) + 0.5 for curr in range(size)
        ]
        return [math.log(count / sum(smoothed)) for count in smoothed]

    return RandomnessModel(
        tuple(
            round(secret_logp - identifier_logp, 3)
            for prev in range(size)
            for secret_logp, identifier_logp in zip(
                log_probs(True, prev), log_probs(False, prev)
            )
        )
    )


def _char_bigram_ids(token: Column) -> Column:
    """Return an integer id for each character bigram in the token."""

    def to_bigram_ids(codes: Column) -> Column:
        bigram_ids = F.transform(
            codes, lambda code, i: F.get(codes, i - 1) * len(_ALPHABET) + code
        )
        return F.array_compact(bigram_ids)

    codes = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(_ALPHABET)) - 1
    )
    return let(F.array_remove(codes, -1), to_bigram_ids)


def generate_training_samples(
    docs: DataFrame, max_documents: int = 500, count: int = 20_000
) -> DataFrame:
    """Generate synthetic ``sample`` and ``is_secret`` rows for a corpus with no labelled secrets.

    Secrets are ``count`` digests in common key encodings. Identifiers are words joined in common
    naming styles: ``count`` from source code words, and up to as many from adjacent words in
    ``max_documents`` hash-sampled documents, so the corpus's languages are not scored as random.
    """
    ids = docs.sparkSession.range(count)
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    url_safe = F.translate(base64, "+/", "-_")
    letters = F.translate(base62, string.digits, "")
    keys = [base64, url_safe, base62, letters, F.upper(base62), F.lower(base62), digest]
    secrets = ids.select(
        _choose_by_hash(F.array(*keys, F.upper(digest)), "id").alias("sample")
    )

    texts = corpus.select_id_and_text(docs)
    sampled_ids = (
        texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    trigrams = F.regexp_extract_all(
        F.lower("text"), F.lit("(?<![a-z])[a-z]+ [a-z]+ [a-z]+"), 0
    )
    corpus_phrases = (
        texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select(F.explode(trigrams).alias("phrase"))
        .distinct()
        .orderBy(F.xxhash64("phrase"))
        .limit(count)
    )
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    code_words = (
        _choose_by_hash(vocabulary, "id", F.lit(position)) for position in range(3)
    )
    phrases = corpus_phrases.union(ids.select(F.concat_ws(" ", *code_words)))
    identifiers = phrases.select(_make_identifier(F.col("phrase")).alias("sample"))
    return secrets.withColumn("is_secret", F.lit(True)).union(
        identifiers.withColumn("is_secret", F.lit(False))
    )


def _make_identifier(phrase: Column) -> Column:
    """Format a phrase in a common naming style, sometimes with a number or date suffix."""
    seed = F.pmod(F.xxhash64(phrase), 10_000).cast("int")
    date_suffix = F.date_format(F.date_add(F.lit("2000-01-01"), seed), " yyyy MM dd ")
    suffixes = [
        F.concat(F.lit(" "), seed % 300),
        F.concat(F.lit(" v"), seed % 10),
        date_suffix,
    ]
    words = F.concat(
        phrase, F.rtrim(_choose_by_hash(F.array(*suffixes, *[F.lit("")] * 6), seed))
    )
    cased = _choose_by_hash(
        F.array(words, words, F.initcap(words), F.upper(words)), phrase, F.lit(1)
    )
    return F.replace(
        cased,
        F.lit(" "),
        _choose_by_hash(F.lit(["", "", "_", "-", "/"]), phrase, F.lit(2)),
    )


def _choose_by_hash(choices: Column, *seeds: Column | str) -> Column:
    return let(
        choices, lambda options: options[F.pmod(F.xxhash64(*seeds), F.size(options))]
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Add ``secrets``: spans of ``kind``, ``start``, ``end`` and ``value_start``, sorted by start.

    Offsets are in code points and ends are exclusive. The kinds ``assign``, ``access`` and ``hex``
    are regex matches and may overlap each other; the secret itself begins at ``value_start``,
    after the name it is assigned to. ``random`` is any other token of 16 or more characters that
    contains a letter and has a log-likelihood ratio of at least ``min_log_ratio``.

    Each row is scanned independently and in full, regardless of its id. Null text yields no spans.
    All rows and columns are preserved, except that an existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets", _detect_secrets(corpus.text_or_empty(), model, min_log_ratio)
    )


def _detect_secrets(
    text: Column, model: RandomnessModel, min_log_ratio: float
) -> Column:
    def assigned_value_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return F.when(length >= _MIN_ASSIGNED_LENGTH, length)

    def random_token_length(token: Column) -> Column:
        is_random = token.rlike("[A-Za-z]") & (model.log_ratio(token) >= min_log_ratio)
        return F.when(is_random, F.length(token))

    def pack(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.shiftleft(span["value_start"], 32) + span["end"]
        )

    def unpack(packed: Column) -> Column:
        start = F.shiftright(packed, 32)
        end = packed.bitwiseAND(0xFFFFFFFF)
        return F.struct(start, F.lit(_SECRET_KINDS.index("random")), end, start).cast(
            _SPAN_TYPE
        )

    def add_random_spans(spans: Column) -> Column:
        new_spans = F.array_except(
            pack(_match_spans(text, "random", _TOKEN_PATTERN, random_token_length)),
            pack(spans),
        )
        return F.sort_array(F.concat(spans, F.transform(new_spans, unpack)))

    def label_span(span: Column) -> Column:
        offsets = (span[name].alias(name) for name in ("start", "end", "value_start"))
        return F.struct(
            F.lit(list(_SECRET_KINDS))[span["rank"]].alias("kind"), *offsets
        )

    pattern_spans = F.concat(
        _match_spans(text, "assign", _ASSIGNMENT_PATTERN, assigned_value_length),
        _match_spans(text, "access", _ACCESS_KEY_PATTERN, F.length),
        _match_spans(text, "hex", _HEX_PATTERN, F.length),
    )
    return F.transform(let(pattern_spans, add_random_spans), label_span)


def _match_spans(text: Column, kind: str, pattern: str, secret_length) -> Column:
    """Return the spans of matches that end in a secret, i.e. whose ``secret_length`` is not null.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        rank = F.lit(_SECRET_KINDS.index(kind))
        return F.struct(start, rank, end, end - secret_length(match)).cast(_SPAN_TYPE)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, running_totals(lengths), build_span)
        return F.when(
            F.exists(matches, lambda match: secret_length(match).isNotNull()),
            F.filter(spans, lambda span: span["value_start"].isNotNull()),
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 10.0,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``mask``.

    Overlapping or adjacent spans get a single mask. The name a secret is assigned to is preserved,
    as are null texts, all rows and all other columns.
    """

    def apply_mask(spans: Column) -> Column:
        # With starts and ends sorted independently, the text outside all spans lies between each
        # end and the next start.
        starts = F.array_append(
            F.sort_array(spans["value_start"]), F.length("text").cast("long")
        )
        ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
        gaps = F.filter(
            F.zip_with(ends, starts, lambda end, start: F.array(end + 1, start - end)),
            lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(spans)),
        ).cast("array<array<int>>")

        def extract_gaps(chars: Column) -> Column:
            return F.transform(
                gaps, lambda gap: F.array_join(F.slice(chars, gap[0], gap[1]), "")
            )

        redacted = F.array_join(let(F.split("text", ""), extract_gaps), mask)
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn(
        "text",
        let(_detect_secrets(corpus.text_or_empty(), model, min_log_ratio), apply_mask),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a regex-span digest."""
    docs = corpus.read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(*kinds: str) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(filter_spans(*kinds), format_span), ",")

    *pattern_kinds, model_kind = _SECRET_KINDS
    return find_secrets(docs, train(generate_training_samples(docs))).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        F.sha2(format_spans(*pattern_kinds), 256).alias("base_sha256"),
        format_spans(*_SECRET_KINDS).alias("spans"),
        count_spans(model_kind),
    )
