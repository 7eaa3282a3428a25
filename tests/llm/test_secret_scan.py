"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import random
import re
import string
from itertools import accumulate

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_words,
)
from tests.support import evaluate, physical_plan, rows
from tillroll.cluster import create_small_df
from tillroll.llm import secret_scan
from tillroll.llm.arrays import running_totals

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
KEY = "q7Zx9KfT2mWv8LpR4sYb"
HEX = "0123456789abcdef01234567"


def reference_secret_spans(text) -> list[tuple]:
    text = text or ""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs = make_docs_df(
        spark, [" ".join(generate_words(random.Random(5), 9_000)), *EDGE_CASE_TEXTS]
    )
    return secret_scan.train(secret_scan.generate_training_samples(docs, count=8_000))


def test_known_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(5)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\N{KEY}",
        "abcde",
    ]
    fragments += ["AKIA", "ABCDEFG1", "ABCDEFG1", HEX[:12], HEX[:23], "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)),
        f"token=token: abcdefg token=abcdef AKIA{'Z' * 15} AKIA{'Z' * 16} {HEX[1:]} {HEX}",
        f"é secret='{HEX}' " * 5_000,
    ]
    actual = collect_by_id(
        secret_scan.find_secrets(make_docs_df(spark, texts), model), "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in actual[doc_id] if span.kind != "random"
        ] == reference_secret_spans(text)


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(6)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_lowercase + string.digits, string.digits + "ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(22, 44)))
        for alphabet in alphabets * 60
    ]
    identifiers = ["".join(generate_words(rng, 6)) for _ in range(100)]
    identifiers += """internationalization getElementsByTagName XMLHttpRequestUpload 4111111111111111
        MAXIMUM_RETRY_ATTEMPTS usr/share/fonts/truetype quarterly-figures-2023-10-05
        calculate_shipping_costs_v2 Donaudampfschifffahrt ------------------------""".split()
    actual = collect_by_id(
        secret_scan.find_secrets(make_docs_df(spark, keys + identifiers), model),
        "secrets",
    )
    assert sum(bool(actual[doc_id]) for doc_id in range(len(keys))) >= 0.97 * len(keys)
    assert [
        name for doc_id, name in enumerate(identifiers, len(keys)) if actual[doc_id]
    ] == []


def test_log_ratio_uses_smoothed_transition_counts(spark):
    samples = [("abab", True), ("aa", False), (None, True), ("ab", None)]
    trained_model = secret_scan.train(
        create_small_df(spark, samples, {"sample": "string", "is_secret": "boolean"})
    )
    expected = math.log((2.5 / 35) / (0.5 / 34))
    assert evaluate(spark, trained_model.log_ratio, ["ab", ""]) == pytest.approx(
        [expected, 0], abs=1e-3
    )


def test_redaction_masks_only_secrets(spark, model):
    cases = {
        f'\N{KEY} token = "{HEX}" and {KEY}.': '\N{KEY} token = "[REDACTED]" and [REDACTED].',
        f"{KEY} password=zz.{HEX}.zz": "[REDACTED] password=[REDACTED]",
        KEY: "[REDACTED]",
        "token: none": "token: none",
        "": "",
        None: None,
    }
    actual = collect_by_id(
        secret_scan.redact_secrets(make_docs_df(spark, list(cases)), model), "text"
    )
    assert actual == dict(enumerate(cases.values()))


def test_preserves_edge_case_rows_and_extra_columns_without_shuffle_or_python_udf(
    spark, model
):
    docs = make_docs_df(spark, [KEY] * 3, [None, 1, 1], extra=["secrets", "sample"])
    assert rows(
        secret_scan.find_secrets(docs, model), "doc_id", "secrets.kind", "sample"
    ) == [(doc_id, ["random"], "extra") for doc_id in (None, 1, 1)]
    assert secret_scan.find_secrets(make_docs_df(spark, []), model).count() == 0
    scanned_df = secret_scan.find_secrets(
        spark.range(1).selectExpr("string(id) as text"), model
    )
    assert not re.search("Exchange|Python", physical_plan(scanned_df))


def test_running_totals_carry_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in range(20)]
    actual = evaluate(spark, running_totals, arrays, "array<int>")
    assert actual == [list(accumulate(values)) for values in arrays]
