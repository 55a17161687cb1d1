"""Near-duplicate detection using SimHash fingerprints and a sharded Gray-order index.

Only fingerprints are shuffled. Distinct fingerprints are partitioned into bounded-size shards so
that every near-duplicate pair shares at least one shard. Each shard's index reduces its pairs to a
spanning forest, and the forests are merged into connected components. No link is missed, and no
group is expanded into all of its pairs.
"""

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from tillbook.llm.batches import map_texts, configure_python_workers
from tillbook.llm.documents import document_key, replicate_documents
from tillbook.llm.gray_index import GrayIndex
from tillbook.operators.components import connected_components
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join, get_shuffle_partitions
from tillbook.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1 << 14

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a bigint, lowercasing only A-Z.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    A text shorter than ``shingle_words`` forms a single shingle; null or blank text hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> list[int]:
        return [
            _simhash(raw, shingle_words)
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]

    return map_texts(hash_batch, text, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked when the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Texts are
    never truncated. Null and empty texts are duplicates of each other, and duplicate rows get the
    same result. Rows with a null id are linked as usual, but ``component_id`` is null only if
    every id in the component is. Empty input produces empty output.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties on id are broken by text hash, and exact duplicate rows are kept only once.
    """
    representatives = _with_group_representatives(
        docs, shingle_words, max_distance
    ).filter("document = leader")
    copy_counts = representatives.select("document", lit(1).alias("times")).distinct()
    return replicate_documents(docs, document_key(), copy_counts)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    configure_python_workers()
    bucketed, num_rows = _assign_lsh_buckets(
        fingerprints.select("fingerprint"), max_distance, shard_size
    )
    shard = pmod("route", lit(max(1, math.ceil(num_rows / shard_size)))).alias("shard")

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        index = GrayIndex(rows["fingerprint"].to_numpy().view(np.uint64))
        a = index.fingerprints.view(np.int64)
        b = index.group_leaders(max_distance).view(np.int64)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    # Without an explicit count, AQE would coalesce partitions that are small but CPU-intensive.
    shards = bucketed.select("fingerprint", shard).repartition(
        get_shuffle_partitions(bucketed), "shard"
    )
    return shards.groupBy("shard").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8", num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group representative (``leader``)."""
    hashed = stage(
        docs.select(
            document_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("document.doc_id").alias("unnamed"), "document")
    distinct_fingerprints = stage(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    members = stage(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["document"].alias("leader")
    )
    representative_lookup = lookup_join(members, representatives, "component").select(
        "fingerprint", "leader"
    )
    return lookup_join(hashed, representative_lookup, "fingerprint")


def _assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, int]:
    """Replicate fingerprints into LSH buckets (``route``) and return the rows and their count.

    Two fingerprints within ``max_distance`` agree on at least one of ``max_distance + 1`` disjoint
    bit masks, so bucketing by mask and masked value puts them in a common bucket. Buckets larger
    than ``max_bucket_size`` are split recursively on their remaining bits while enough are left.
    """
    refine = partial(_refine_mask, parts=max_distance + 1)
    pending, masks = fingerprints.withColumn("mask", lit(0).cast("bigint")), {0}
    finalized, total_rows = [], 0
    while True:
        child_masks = create_map(
            *(lit(value) for mask in masks for value in (mask, refine(mask)))
        )
        rows = pending.select(
            "fingerprint", explode(child_masks[col("mask")]).alias("mask")
        )
        rows = rows.withColumn("route", expr("xxhash64(mask, fingerprint & mask)"))
        masks = {child for mask in masks for child in refine(mask)}
        needs_split = (col("count") > max_bucket_size) & lit(all(map(refine, masks)))
        bucket_sizes = rows.groupBy("route").count()
        num_finalized_rows, num_oversized_buckets = bucket_sizes.agg(
            F.sum(when(~needs_split, col("count"))), count_if(needs_split)
        ).first()
        total_rows += num_finalized_rows or 0
        if not num_oversized_buckets:
            return union_all([*finalized, rows]), total_rows
        flagged = stage(
            lookup_join(rows, stage(bucket_sizes.filter(needs_split)), "route", "left")
        )
        finalized.append(flagged.filter("count IS NULL").drop("count"))
        pending = flagged.filter("count IS NOT NULL")


def _refine_mask(mask: int, parts: int) -> list[int]:
    """Extend a signed mask with each of ``parts`` disjoint subsets of its unset bits.

    Returns an empty list if fewer than ``parts`` bits are unset.
    """
    unset_bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    return (
        [mask | sum(unset_bits[part::parts]) for part in range(parts)]
        if len(unset_bits) >= parts
        else []
    )
