"""Tests for BM25 search against a brute-force reference that scores every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.corpus import edge_case_docs, random_text, table
from tests.support import physical_plan
from tillbook.llm import jobs, search
from tillbook.llm.wand import BLOCK_SIZE, BlockMaxIndex, TopK
from tillbook.sources.literal import create_dataframe


def terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def assert_expected_ranking(actual: list, docs: list, queries: list, k: int) -> None:
    doc_terms = [
        (doc_id, Counter(terms(text)))
        for doc_id, text, *_ in docs
        if doc_id is not None
    ]
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.log1p((len(doc_terms) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    mean_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)

    def bm25_score(query_terms: set, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            idf[t] * 2.2 * tf[t] / (tf[t] + length_norm)
            for t in query_terms & tf.keys()
        )

    expected = []
    for query_id, text in queries:
        query_terms = set(terms(text))
        ranked = sorted(
            (-bm25_score(query_terms, tf), doc_id) for doc_id, tf in doc_terms
        )[:k]
        expected += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1) if s
        ]
    actual, expected = sorted(actual), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-4
    )


def test_corpus_ranking_matches_brute_force(spark, corpus_dir, corpus_texts):
    queries = [doc for doc in corpus_texts.items() if doc[0] % 100 == 0]
    actual = jobs.search_similar_documents(spark, corpus_dir).collect()
    assert_expected_ranking(actual, list(corpus_texts.items()), queries, 10)


def test_results_merge_exactly_across_shards_and_query_blocks_with_ties_and_edge_cases(
    spark,
):
    rows = edge_case_docs() + [
        (500 - i, random_text(i % 60, 5 + i % 60, "abc")) for i in range(400)
    ]
    queries = [(i, random_text(i, 6, "abc")) for i in range(12)]
    queries += [
        (20, random_text(8, 80)),
        (21, "漢字 unknown"),
        (22, "unknown"),
        (23, ""),
        (24, None),
    ]
    index = search.build_index(table(spark, rows, clashing=True), shard_bytes=4000)
    assert index.count() > 16
    queries_df = create_dataframe(
        spark, [*queries, queries[0], (None, "aa")], "query_id bigint, text string"
    )
    assert_expected_ranking(
        search.search(index, queries_df, k=4, block_terms=60).collect(),
        rows,
        queries,
        4,
    )


def test_index_has_one_file_per_shard_and_is_not_shuffled_per_query_block(spark):
    rows = [(i, random_text(i, 40, "abc")) for i in range(200)]
    index = search.build_index(table(spark, rows).coalesce(1), shard_bytes=4000)
    assert len(index.inputFiles()) == index.count() > 4
    queries_df = create_dataframe(spark, rows[:20], "query_id bigint, text string")
    result_df = search.search(index, queries_df, k=3, block_terms=40)
    assert re.findall(r"Exchange (\w+\(\w+)", physical_plan(result_df)) == [
        "hashpartitioning(query_id"
    ]
    assert_expected_ranking(result_df.collect(), rows, rows[:20], 3)


def test_block_max_pruning_skips_blocks_below_threshold():
    rng = np.random.default_rng(0)
    impacts = (rng.pareto(2, (4, 8000)) * 1000 + 1).astype(np.uint32)
    impacts *= rng.random(impacts.shape) < [[0.9], [0.5], [0.2], [0.01]]
    term_ids, doc_ids = np.nonzero(impacts)
    index = BlockMaxIndex(
        np.arange(8000), np.bincount(term_ids), doc_ids, impacts[term_ids, doc_ids]
    )
    top_k = TopK(5)
    n_scored_blocks = index.search(np.arange(4), top_k)
    ranking = np.argsort(-impacts.sum(0, dtype=int), kind="stable")
    assert top_k.doc_ids.tolist() == ranking[:5].tolist()
    assert n_scored_blocks < 0.1 * 8000 / BLOCK_SIZE


def test_empty_input_returns_no_rows(spark, no_docs):
    queries_df = create_dataframe(spark, [(1, "word")], "query_id bigint, text string")
    assert search.search(search.build_index(no_docs), queries_df).collect() == []


def test_rejects_non_positive_k(no_docs):
    with pytest.raises(ValueError, match="positive"):
        search.search(no_docs, no_docs, k=0)
