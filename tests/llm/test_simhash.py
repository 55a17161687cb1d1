"""Test SimHash fingerprints, the Gray code index and grouping against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import as_multiset, edge_case_docs, split_words
from tillbook.llm import jobs, simhash
from tillbook.llm.gray_index import GrayIndex, gray_rank
from tillbook.sources.literal import create_dataframe


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(values, max_distance: int = 3) -> set[tuple[int, int]]:
    pairs = combinations(sorted(set(values)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def generate_clustered_fingerprints(seed: int, count: int, bits: int = 64) -> list[int]:
    """Generate fingerprints by a random walk that flips 1-4 bits per step, with random restarts."""
    rng, values = random.Random(seed), [0]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 4)))
        values.append(
            rng.getrandbits(bits) if rng.random() < 0.05 else values[-1] ^ flip_mask
        )
    return values


def expected_groups(docs) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    values = [value for _, value in doc_fingerprints]
    components = connected_components(values, close_pairs(values))
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, v in doc_fingerprints
                    if v in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def test_gray_rank_inverts_gray_encoding():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize(
    ("count", "distance"), [(1, 3), (2, 64), (3, 4), (601, 3), (300, 0), (257, 9)]
)
def test_index_finds_each_close_pair_once(count, distance):
    values = generate_clustered_fingerprints(count, count)
    index = GrayIndex(np.array(values, np.uint64))
    actual_pairs = [
        tuple(sorted(pair))
        for a, b in index.close_pairs(distance)
        for pair in zip(index.fingerprints[a].tolist(), index.fingerprints[b].tolist())
    ]
    assert sorted(actual_pairs) == sorted(close_pairs(values, distance))


def test_splitting_oversized_shards_preserves_connected_components(spark):
    values = {
        value - 2**63
        for value in generate_clustered_fingerprints(1, 300)
        + generate_clustered_fingerprints(2, 300, bits=14)
    }
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, shard_size=20).collect()
    assert connected_components(values, edges) == connected_components(
        values, close_pairs(values)
    )


def test_corpus_groups_match_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (i, f"{value:016x}", group_id)
        for i, value, group_id in expected_groups(corpus_texts.items())
    ]
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert as_multiset(jobs.group_near_duplicates(spark, corpus_dir)) == as_multiset(
        expected
    )


def test_edge_case_groups_match_brute_force(odd_docs):
    actual = simhash.find_near_duplicate_groups(odd_docs).collect()
    assert as_multiset(
        (i, value % 2**64, group_id) for i, value, group_id in actual
    ) == as_multiset(expected_groups(edge_case_docs()))


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert as_multiset(deduplicated_df.select("doc_id")) == as_multiset(
        zip([1, 4, 5, 6, None, 8, 8, -11, 12])
    )


def test_drop_near_duplicates_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []
