"""Tests for text statistics (against brute force) and per-host boilerplate removal."""

from collections import Counter

from tests.llm.corpus import (
    Doc,
    as_multiset,
    edge_case_docs,
    random_text,
    split_words,
    table,
)
from tillbook.llm import jobs
from tillbook.llm.quality import QualityThresholds, evaluate_quality

STATISTICS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_statistics(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_on_corpus(spark, corpus_dir, corpus_texts):
    actual = jobs.judge_document_quality(spark, corpus_dir).collect()
    expected = [expected_statistics(*doc) for doc in corpus_texts.items()]
    assert as_multiset(row[: len(STATISTICS)] for row in actual) == as_multiset(
        expected
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in actual)


def test_statistics_match_reference_on_edge_cases(spark):
    texts = ["a a a a", "a b c\na b c\n \n \na b c ", "a b", "x y z x y z q #<|>"]
    rows = [*edge_case_docs(), *enumerate(texts, 100)]
    stats_df = evaluate_quality(table(spark, rows, clashing=True)).select(STATISTICS)
    assert as_multiset(stats_df) == as_multiset(
        expected_statistics(*row) for row in rows
    )


def test_removes_host_boilerplate_and_rejects_depleted_documents(spark):
    notice = random_text(0, 70)
    rows = [
        Doc(i, f"{random_text(i, 90)}\nPage {i * 7}  of  SHOP\n{notice}", source=None)
        for i in (1, 2, 3)
    ]
    rows += [
        Doc(4, f"page 1 of shop\nhello\n{notice}", source=None),
        Doc(4, f"page 1 of shop\nhello\n{notice}", source=None),
        Doc(5, f"page 1 of shop\n{notice}", source="other"),
        *(Doc(i, random_text(6, 60)) for i in range(6, 12)),
    ]
    quality_df = evaluate_quality(
        table(spark, rows), limits=QualityThresholds(max_line_documents=3)
    )
    assert as_multiset(
        quality_df.select("doc_id", "removed_lines", "kept", "clean_text")
    ) == as_multiset(
        [
            *((i, 2, True, random_text(i, 90)) for i in (1, 2, 3)),
            *[(4, 2, False, "hello")] * 2,
            *((doc.doc_id, 0, True, doc.text) for doc in rows[5:]),
        ]
    )


def test_boilerplate_line_must_also_exceed_host_share_threshold(spark):
    rows = [
        (i, f"{random_text(i, 60)}\n{'often' if i < 8 else 'seldom'}")
        for i in range(12)
    ]
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=0.5)
    stripped_df = evaluate_quality(table(spark, rows), limits=thresholds).filter(
        "removed_lines > 0"
    )
    assert as_multiset(stripped_df.select("doc_id")) == as_multiset(zip(range(8)))


def test_template_is_detected_on_both_small_and_large_hosts(spark):
    template = random_text(-1, 70, "vwxyz")
    host_sizes = {"small": 20, "hot": 7000}
    rows = [
        Doc(i, random_text(i, 8) + f"\n{template}\nOf it." * (i < 6), source=host)
        for host, size in host_sizes.items()
        for i in range(size)
    ]
    stripped_df = evaluate_quality(table(spark, rows)).filter("removed_lines > 0")
    assert as_multiset(
        stripped_df.select("doc_id", "depleted", "kept", "clean_text")
    ) == as_multiset(
        (i, True, False, random_text(i, 8) + suffix)
        for i in range(6)
        for suffix in ("", "\nOf it.")
    )


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs).collect() == []
