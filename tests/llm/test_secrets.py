"""Tests for grammar inference and secret scanning.

The scanner is checked against a regex baseline and held-out credentials. All credentials are
synthetic test data.
"""

import hashlib
import random
import re
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import as_multiset, edge_case_docs, random_text, table
from tillbook.llm import credential_formats, jobs, secrets
from tillbook.llm.automata import infer_automaton
from tillbook.llm.spans import summarise_spans

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def expected_baseline_report(doc_id, text, *_):
    spans = sorted(
        (match.start(), rule_id, f"{kind}:{match.start()}:{match.end()}")
        for rule_id, (kind, pattern, group, min_length) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_id == i for _, rule_id, _ in spans) for i in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def scanner(corpus):
    return secrets.train_secret_scanner(corpus)


def test_state_merging_recovers_loop_and_transition_probabilities():
    rng = np.random.default_rng(0)
    automaton = infer_automaton(
        "x" + "ab" * (n - 1) + "y" for n in rng.geometric(0.5, 2000)
    )
    assert len(automaton.bits) == 4
    short_score, long_score, invalid_score = automaton.log_likelihood(
        ["xy", "x" + "ab" * 20 + "y", "xbay"]
    )[:, 0]
    assert (short_score, long_score) == pytest.approx(
        (-1, -21), rel=0.1
    ) and invalid_score < -25


def test_corpus_spans_match_regex_baseline_with_no_model_detections(
    spark, corpus_dir, corpus_texts
):
    actual = jobs.scan_for_secrets(spark, corpus_dir).collect()
    assert as_multiset(row[:5] for row in actual) == as_multiset(
        expected_baseline_report(*doc) for doc in corpus_texts.items()
    )
    assert any(row.n_assign for row in actual) and not any(
        row.n_model for row in actual
    )


def test_edge_case_rows_and_boundary_matches(spark):
    texts = [
        f"\U0001f600 API_KEY':  '{'a1' * 16}' toKen=abcdefghij secret=token=a",
        f"passwd=short token=1234567 AKIA{'Z' * 11} AKIA{'Z' * 12} {'f' * 31} {'0' * 50_000}",
    ]
    rows = [*edge_case_docs(), *enumerate(texts, 100)]
    docs = table(spark, rows, clashing=True)
    actual = summarise_spans(
        secrets.train_secret_scanner(docs).scan(docs), secrets.RULES
    ).collect()
    assert as_multiset(row[:5] for row in actual) == as_multiset(
        expected_baseline_report(*row) for row in rows
    )


def test_detects_held_out_credentials_by_format_alone(scanner):
    for format_name, keys in credential_formats.generate_synthetic_credentials(
        count=50, seed=1
    ).items():
        detections = scanner.find(pa.array([f"use {key}. Then" for key in keys]))
        assert (
            mean(
                bool(spans) and spans[0][:2] == (format_name, 4) for spans in detections
            )
            >= 0.9
        ), format_name


def test_benign_long_tokens_are_not_flagged(scanner):
    benign_text = """internationalization AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_INTERVAL_MS
    example.com/questions/12345/how-to-sort 2024-03-19T14-45-33.000 4000123412341234
    DONAUDAMPFSCHIFFFAHRT
    org.apache.spark.sql.functions /usr/local/lib/python3.13/site-packages ------------------"""
    assert scanner.find(pa.array([benign_text])) == [[]]


def test_learns_internal_credential_format_from_corpus(spark):
    rng = random.Random(0)
    keys = ["zq-" + "".join(rng.choices("jkqvwxz", k=20)) for _ in range(80)]
    rows = [
        (i, f"{random_text(i, 20)} password: {key} end")
        for i, key in enumerate(keys[1:])
    ]
    docs = table(spark, [*rows, (-1, f"leaked {keys[0]} here")])
    result = secrets.train_secret_scanner(docs).scan(docs).filter("doc_id = -1").first()
    assert result.spans == [(secrets.INTERNAL_FORMAT, 7, 30)]


def test_redaction_replaces_only_secrets(spark, scanner):
    docs = table(
        spark,
        [*edge_case_docs(), (99, f"é token={'ab' * 20} and AKIA{'Q' * 16}!")],
        clashing=True,
    )
    redacted_df = scanner.redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        *(doc[:2] for doc in edge_case_docs()),
        (99, "é [assign] and [access]!"),
    ]
    assert as_multiset(redacted_df.select("doc_id", "text")) == as_multiset(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert secrets.train_secret_scanner(no_docs).scan(no_docs).collect() == []
