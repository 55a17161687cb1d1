"""Tests for PII detection.

Belief propagation is checked against exact enumeration, and the scanner against a regex baseline
and held-out texts. All names, numbers and addresses are synthetic test data.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import as_multiset, edge_case_docs, table
from tillbook.llm import jobs, pii, pii_examples
from tillbook.llm.crf import SkipChainCrf, TokenGraph
from tillbook.llm.spans import summarise_spans


def luhn(match: str) -> bool:
    digits = re.findall("[0-9]", match)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


BASELINE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
]


def expected_baseline_report(doc_id, text, *_):
    spans = sorted(
        (match.start(), rule_id, f"{kind}:{match.start()}:{match.end()}")
        for rule_id, (kind, pattern, is_valid) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = [sum(rule_id == i for _, rule_id, _ in spans) for i in range(4)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
    )


def find_matches(scanner, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scanner.find(pa.array([text]))[0]
    ]


@pytest.fixture(scope="module")
def scanner(corpus):
    return pii.train_pii_scanner(corpus)


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([], 1e-5), ([(1, 5)], 1e-5), ([(0, 3)], 0.02)]
)
def test_belief_propagation_matches_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(0)
    weights, chain, skip = (
        rng.normal(size=(n, 3)).astype(np.float32) for n in (6, 3, 3)
    )
    model = SkipChainCrf(weights, chain, (skip + skip.T) / 2)
    graph = TokenGraph(
        np.arange(6)[None], np.array([0, 4]), np.array(skips, int).reshape(-1, 2).T
    )
    exact = np.zeros((3, 6))
    for y in product(range(3), repeat=6):
        score = weights[range(6), y].sum() + sum(
            chain[y[i], y[i + 1]] for i in (0, 1, 2, 4)
        )
        exact[y, range(6)] += np.exp(
            score + sum(model.skip[y[a], y[b]] for a, b in skips)
        )
    assert model.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_corpus_spans_match_regex_baseline_with_few_false_positives(
    spark, corpus_dir, corpus_texts
):
    actual = jobs.scan_for_personal_data(spark, corpus_dir).collect()
    assert as_multiset(row[:6] for row in actual) == as_multiset(
        expected_baseline_report(*doc) for doc in corpus_texts.items()
    )
    prose_rows = [
        row for row in actual if not re.search("[0-9@]", corpus_texts[row.doc_id])
    ]
    assert sum(bool(row.spans) for row in prose_rows) <= 0.005 * len(prose_rows)


def test_edge_case_rows_and_boundary_matches(spark):
    texts = [
        "\U0001f600 a@b.c_d@e.f x@y z@@w.v 4111111111111111@mail.example.com",
        "1.2.3.4.5.6.7.8 256.1.1.1.1 0000255.0.0.1 1.2.3.1000",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 4111 1111 1111 1111 2222",
        "+1 (555) 010-0199. +12345678, +1234567890123456",
    ]
    rows = [*edge_case_docs(), *enumerate(texts, 100)]
    docs = table(spark, rows, clashing=True)
    actual = summarise_spans(
        pii.train_pii_scanner(docs, n_texts=50).scan(docs), pii.RULES
    ).collect()
    assert as_multiset(row[:6] for row in actual) == as_multiset(
        expected_baseline_report(*row) for row in rows
    )


def test_precision_and_recall_on_held_out_examples(scanner):
    texts, true_spans = zip(*pii_examples.generate_labelled_texts([], 200, seed=1))
    predicted, expected = (
        {
            (text_index, span)
            for text_index, spans in enumerate(span_lists)
            for span in spans
        }
        for span_lists in (scanner.find(pa.array(texts)), true_spans)
    )
    assert len(predicted & expected) > 0.93 * len(predicted) and len(
        predicted & expected
    ) > 0.88 * len(expected)


def test_context_distinguishes_birth_dates_from_other_dates(scanner):
    text = "He was born on 3 May 1971 in town. The meeting is on 4 June 2020. "
    text += "He lives at 12 Elm Road."
    assert find_matches(scanner, text) == [
        ("birth_date", "3 May 1971"),
        ("address", "12 Elm Road"),
    ]


def test_skip_edges_propagate_names_to_distant_mentions_within_document(
    scanner, monkeypatch
):
    mention = "The deal is off, and QUORVANE knows it."
    text = f"Dr. Quorvane will see you. {'It was a long day. ' * 300}{mention}"
    assert find_matches(scanner, text) == [("name", "Quorvane"), ("name", "QUORVANE")]
    assert scanner.find(pa.array([text, mention]))[1] == []
    monkeypatch.setattr(pii, "_skip_edges", lambda _: np.empty((2, 0), int))
    assert find_matches(scanner, text) == [("name", "Quorvane")]


@pytest.mark.parametrize(
    ("name", "later"), [("Wu", "Wu"), ("Ng", "Ng"), ("Quorvane", "quorvane")]
)
def test_short_and_lowercase_names_are_detected_after_first_mention(
    scanner, name, later
):
    mention = f"The deal is off, and {later} knows it."
    text = f"Dr. {name} will see you. {'It was a long day. ' * 300}{mention}"
    assert find_matches(scanner, text) == [("name", name), ("name", later)]
    assert scanner.find(pa.array([text, mention]))[1] == []


def test_empty_input_returns_no_rows(no_docs):
    assert pii.train_pii_scanner(no_docs, n_texts=10).scan(no_docs).collect() == []
