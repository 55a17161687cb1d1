"""Tests for source mixing: targets against iterative redistribution, and schedule invariants."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    Doc,
    as_multiset,
    edge_case_docs,
    random_text,
    split_words,
    table,
)
from tests.support import settings
from tillbook.llm import jobs, mixing
from tillbook.sources.literal import create_dataframe


def expected_capped_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(source_sizes.values())
    while True:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining -= targets[source]
            del weights[source]


def assert_expected_usage(usage: list, docs: list) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        source_sizes[doc.source] += len(split_words(doc.text))
    targets = expected_capped_targets(source_sizes)
    assert as_multiset((row.doc_id, row.size) for row in usage) == as_multiset(
        (doc.doc_id, len(split_words(doc.text))) for doc in docs
    )
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_every_corpus_source_meets_its_target(spark, corpus_dir, corpus):
    assert_expected_usage(
        jobs.mix_sources(spark, corpus_dir).collect(), corpus.collect()
    )


def test_edge_case_rows_and_capped_sources(spark):
    extra_sources = [("a", 4000), ("B", 0), ("é", 2500), ("", 10), ("zz", 9000)]
    rows = edge_case_docs() + [
        Doc(100 + i, random_text(i, n), source=name)
        for i, (name, n) in enumerate(extra_sources)
    ]
    docs = table(spark, rows, clashing=True)
    mix = jobs.build_default_mix(docs)
    usage = mix.usage().select("document.doc_id", "*").collect()
    assert_expected_usage(usage, list(set(rows)))

    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    expected = [
        (row.doc_id,)
        for row in usage
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    actual = mixed_df.select(*Doc._fields).collect()
    assert as_multiset(row[:1] for row in actual) == as_multiset(expected)
    assert set(map(tuple, actual)) <= set(rows)


def test_every_schedule_prefix_is_balanced_regardless_of_partitioning(spark):
    docs = table(
        spark, [Doc(i, random_text(i, 37), source="abcd"[i % 4]) for i in range(160)]
    )
    weights_df = create_dataframe(
        spark, [("a", 1.0), ("b", 3.0), ("c", 4.0)], "source string, weight double"
    )
    sizes_df = mixing.measure_document_sizes(docs)
    segments = mixing.plan_mix(sizes_df, weights_df, block_words=20).schedule.collect()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert as_multiset(
            mixing.plan_mix(sizes_df, weights_df, block_words=20).schedule
        ) == as_multiset(segments)

    block_sizes = Counter()
    for segment in segments:
        block_sizes[segment.slot, segment.source] += segment.n_words
    assert (
        set(block_sizes.values()) == {20}
        and len(block_sizes) == len({slot for slot, _ in block_sizes}) == 296
    )
    blocks_per_source = Counter()
    for n_blocks, (_, source) in enumerate(sorted(block_sizes), 1):
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[s] - n_blocks * w / 8) <= 4
            for s, w in zip("abcd", (1, 3, 4, 0))
        )
    scheduled_words = [
        (seg.document, seg.pass_no, seg.first_word + i)
        for seg in segments
        for i in range(seg.n_words)
    ]
    assert len(set(scheduled_words)) == len(scheduled_words) and {
        offset for *_, offset in scheduled_words
    } == set(range(37))


def test_empty_input_returns_no_rows(no_docs):
    assert jobs.build_default_mix(no_docs).documents(no_docs).collect() == []
