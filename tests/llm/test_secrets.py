"""Tests for secret detection, checked against a pure-Python reference scanner. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelspark.llm import jobs
from panelspark.llm.secrets import max_window_entropy, redact, find_secret_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
)

BASE64_KEY = "q7Zt+Xw2LmP9vB4nRk8sYd3/Hc6JfA1g"
HEX_KEY = "9F3A7C1E5B8D2046AF17C3E9B5D8"
BASE32_KEY = "JBSW3YDPEH7PK4XQZ2MNC5TR"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def scan_texts(spark, texts: list, expression) -> list:
    return [
        value
        for _, value in sorted(
            documents(spark, enumerate(texts)).select("doc_id", expression).collect()
        )
    ]


def find_secrets_by_regex(text: str) -> list[tuple]:
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_python_reference(spark):
    fragments = ["token", "PassWord", "api_key", "ſecret", ": ", "=", '"']
    fragments += [" ", "abc", "😀", "AKIA", "Z9" * 4, "0f" * 6, "\n"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
    ]
    actual = scan_texts(spark, texts, find_secret_spans("text", classes=()))
    assert actual == [find_secrets_by_regex(text or "") for text in texts]
    assert {span.kind for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_incremental_entropy_matches_brute_force(spark):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(1, 60)))
        for _ in range(200)
    ]
    expected = [
        max((compute_entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=0)
        for text in texts
    ]
    assert scan_texts(
        spark, texts, max_window_entropy(F.col("text"), "abcdef", 8)
    ) == pytest.approx(expected, abs=1e-9)


def test_classifies_high_entropy_keys_even_inside_low_entropy_strings(spark):
    texts = [
        f"😀 {key}."
        for key in (HEX_KEY, BASE32_KEY, BASE64_KEY, "x" * 200 + BASE64_KEY + "x" * 200)
    ]
    kinds = ["entropy_hex", "entropy_base32", "entropy_base64", "entropy_base64"]
    assert scan_texts(spark, texts, find_secret_spans("text")) == [
        [(k, 2, len(text) - 1)] for k, text in zip(kinds, texts)
    ]


def test_detects_at_least_99_percent_of_random_keys(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert sum(map(bool, scan_texts(spark, keys, find_secret_spans("text")))) >= 297


def test_benign_strings_are_not_flagged(spark):
    texts = [
        generate_prose(3, 200),
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe quickBrownFoxJumpsOverTheLazyDog",
        "/usr/share/doc/python3-numpy/changelog MAX_BUFFER_SIZE_WHILE_COPYING 2021/07/how-we-fixed-a-quirky-bug",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301 ABCDEFGHIJKLMNOPQRSTUVWXYZ0 31415926535897932384626",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    ]
    assert scan_texts(spark, texts, find_secret_spans("text")) == [[]] * len(texts)


def test_allow_list_suppresses_entropy_candidates_but_not_pattern_matches(spark):
    actual = scan_texts(
        spark,
        [BASE64_KEY, f"secret: {BASE64_KEY}"],
        find_secret_spans("text", allow_list=["^q7Zt"]),
    )
    assert actual == [[], [("assign", 0, 40)]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [*EDGE_CASE_TEXTS, f"😀 token={'0a1b' * 8}\ufeff é {BASE64_KEY}", HEX_KEY]
    expected = [*EDGE_CASE_TEXTS, "😀 [SECRET]\ufeff é [SECRET]", "[SECRET]"]
    assert (
        scan_texts(spark, texts, redact("text", find_secret_spans("text"))) == expected
    )


def test_long_texts_are_fully_scanned(spark):
    texts = [
        "é passwd=hunter22 " * 20_000,
        "ab-" * 50_000 + " " + BASE64_KEY,
        "Zz9" * 10_000 + BASE64_KEY,
    ]
    expected = ["é [SECRET] " * 20_000, "ab-" * 50_000 + " [SECRET]", "[SECRET]"]
    assert (
        scan_texts(spark, texts, redact("text", find_secret_spans("text"))) == expected
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert (
        documents(spark, [(None, HEX_KEY)] * 2)
        .select(F.explode(find_secret_spans("text")))
        .count()
        == 2
    )
    assert scan_texts(spark, [], find_secret_spans("text")) == []


def test_job_matches_reference_without_python_udfs_or_shuffle(spark, medium_dir):
    report_df = jobs.secret_report(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    report_by_doc = {row.doc_id: row for row in report_df.collect()}
    for doc in jobs.read_table(spark, medium_dir, "documents").collect():
        spans, row = find_secrets_by_regex(doc.text), report_by_doc[doc.doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and bool(
            row.spans
        ) == bool(spans)
