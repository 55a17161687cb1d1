"""Exact BM25 search over a sharded inverted index.

Each scan task builds shards from its own texts, so indexing needs no shuffle. The document count,
mean document length and per-term document frequencies are aggregated across all shards, so scores
do not depend on sharding. Query blocks are cross joined with the shards without shuffling either
side, each shard is searched with block-max WAND, and the per-shard top-k results are merged.

Terms are lowercased runs of letters and digits. Texts are never truncated.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    desc,
    explode_outer,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    size,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.llm.batches import (
    map_texts,
    lengths_to_offsets,
    configure_python_workers,
    iter_batch_slices,
)
from tillbook.llm.documents import text_or_empty
from tillbook.llm.wand import BlockMaxIndex, TopK
from tillbook.sources.scratch import stage

SHARD_BYTES = 24 << 20
BLOCK_TERMS = 1 << 20

# Per-term scores are quantized to multiples of this unit, so duplicate documents tie exactly.
_SCORE_UNIT = 1e-7
_SHARDS_PER_TASK = 4
_CHUNK_BYTES = 1 << 19
_CHUNK_POSTINGS = 1 << 16
_SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<string>, sizes array<bigint>, "
    "docs binary, counts binary"
)
_BLOCK_SCHEMA = (
    "block int, query_ids array<bigint>, query_sizes array<bigint>, asked array<string>, "
    "weights array<double>, query_terms binary"
)
# Parquet readers and writers buffer many rows regardless of row size, but never across files.
# Writing one row per file bounds their memory use.
_LARGE_ROW_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index with one row per shard of up to roughly ``shard_bytes`` of text.

    Each shard stores its document ids and lengths, its terms and their posting list sizes, and the
    packed postings in ``docs`` and ``counts``. Null or empty texts are indexed but never match.
    Rows with a null id are dropped because results could not identify them. Duplicate rows are
    indexed as separate documents. Empty input produces no shards.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["text"], min(_CHUNK_BYTES, shard_bytes)
            ):
                chunks.append(_count_terms(batch[batch_slice]))
                buffered_bytes += batch["text"][batch_slice].nbytes
                if buffered_bytes >= shard_bytes:
                    yield _build_shard(chunks)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield _build_shard(chunks)

    configure_python_workers()
    valid_docs = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna()
    return stage(
        valid_docs.mapInArrow(build_shards, _SHARD_SCHEMA), **_LARGE_ROW_WRITE_OPTIONS
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each query.

    ``queries`` has ``query_id`` and ``text`` columns; rows with the same id form one query. Each
    distinct query term counts once, and ties are broken by the lower document id. A document must
    contain a query term to match, so null or empty queries return no rows. Queries with a null id
    are dropped. The number of queries is unbounded: each task holds about ``block_terms`` query
    terms at a time.
    """
    if k < 1 or not 0 <= k1 <= 10 or not 0 <= b <= 1:
        raise ValueError(
            "k must be positive, k1 between 0 and 10, and b between 0 and 1"
        )
    shard_tokens = aggregate("lengths", lit(0).cast("bigint"), lambda acc, x: acc + x)
    totals = index.agg(F.count("*"), sum_or_zero(size("lengths")), F.sum(shard_tokens))
    num_shards, num_docs, num_tokens = totals.first()
    scorer = _ShardScorer(
        k, k1, b, mean_length=num_tokens / num_docs if num_tokens else 1.0
    )

    terms = array_distinct(map_texts(_tokenize, col("text"), "array<string>"))
    valid_queries = queries.select(col("query_id").cast("bigint"), "text").filter(
        "query_id IS NOT NULL"
    )
    query_terms = stage(
        valid_queries.select("query_id", explode_outer(terms).alias("term"))
    )
    num_blocks = max(1, math.ceil(query_terms.count() / block_terms))
    shard_block_pairs = _cross_join_shards_and_blocks(
        index,
        num_shards,
        _build_query_blocks(query_terms, index, num_docs, num_blocks),
        num_blocks,
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    return (
        shard_block_pairs.mapInArrow(
            scorer.search_shards, "query_id bigint, doc_id bigint, score bigint"
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select(
            "query_id", "rank", "doc_id", (col("score") * _SCORE_UNIT).alias("score")
        )
    )


def _cross_join_shards_and_blocks(
    index: DataFrame, num_shards: int, query_blocks: DataFrame, num_blocks: int
) -> DataFrame:
    """Return one row per (shard, query block) pair.

    Tasks read shards and blocks directly from storage, so neither side is shuffled or broadcast.
    Each task gets several shards, to reuse top-k thresholds, unless that would leave cores idle.
    """
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        math.ceil(num_shards / _SHARDS_PER_TASK),
        min(num_shards, num_cores // num_blocks),
    )
    staged_blocks = stage(query_blocks, **_LARGE_ROW_WRITE_OPTIONS).coalesce(num_blocks)
    return index.coalesce(num_partitions).crossJoin(
        staged_blocks.hint("shuffle_replicate_nl")
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase terms. A leading or trailing separator adds an empty term."""
    return pc.split_pattern_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM\pN]+"
    )


class _Postings(NamedTuple):
    """Distinct terms, term frequencies and distinct term counts for each document in a chunk."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.DictionaryArray
    counts: np.ndarray
    terms_per_doc: np.ndarray


def _count_terms(docs: pa.RecordBatch) -> _Postings:
    tokens = _tokenize(docs["text"])
    non_empty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(non_empty).dictionary_encode()
    doc_indices = tokens.value_parent_indices().filter(non_empty).to_numpy()
    pairs, counts = np.unique(
        doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    return _Postings(
        docs["doc_id"].to_numpy().copy(),
        np.bincount(doc_indices, minlength=len(docs)),
        pa.DictionaryArray.from_arrays(
            (pairs % 2**32).astype(np.int32), encoded.dictionary
        ),
        _downcast(counts),
        np.bincount(pairs >> 32, minlength=len(docs)),
    )


def _build_shard(chunks: list[_Postings]) -> pa.RecordBatch:
    fields = _Postings(*zip(*chunks))
    doc_ids = np.concatenate(fields.doc_ids)
    lengths = np.concatenate(fields.lengths)
    encoded = pa.chunked_array(fields.terms).unify_dictionaries().chunks
    term_ids = [chunk.indices.to_numpy() for chunk in encoded]

    # Sort by most frequent term, then length: similar documents give tighter block-max bounds.
    order = np.lexsort(
        (lengths, np.concatenate(list(map(_most_frequent_terms, chunks, term_ids))))
    )
    term_ids = np.concatenate(term_ids)
    columns = _to_list_columns(
        doc_ids=doc_ids[order],
        lengths=lengths[order],
        terms=encoded[0].dictionary,
        sizes=np.bincount(term_ids),
    )
    by_term = np.argsort(term_ids, kind="stable")
    docs = np.repeat(_downcast(order.argsort()), np.concatenate(fields.terms_per_doc))
    packed = {
        "docs": _pack(docs[by_term]),
        "counts": _pack(np.concatenate(fields.counts)[by_term]),
    }
    return pa.record_batch(columns | packed)


def _most_frequent_terms(piece: _Postings, terms: np.ndarray) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(piece.doc_ids)), piece.terms_per_doc)
    most_frequent = np.zeros(len(piece.doc_ids), np.int64)
    np.maximum.at(
        most_frequent, doc_indices, piece.counts.astype(np.int64) << 32 | terms
    )
    return most_frequent % 2**32


def _to_list_columns(**columns: np.ndarray | pa.Array) -> dict[str, pa.Array]:
    """Wrap each array in a single-row list column."""
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest dtype that can hold the maximum value."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _pack(values: np.ndarray) -> pa.Array:
    return pa.array([_downcast(values).tobytes()])


def _unpack(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), f"u{packed.as_buffer().size // count}")


def _build_query_blocks(
    query_terms: DataFrame, index: DataFrame, num_docs: int, num_blocks: int
) -> DataFrame:
    """Return one row per ``block`` with its queries, distinct terms (``asked``) and IDF weights.

    The ``query_terms`` column packs each query's terms contiguously, as indices into ``asked``.
    """
    doc_freq = F.sum("sizes")
    weights = (
        index.select(inline(arrays_zip("terms", "sizes")))
        .groupBy(col("terms").alias("term"))
        .agg(log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight"))
    )
    return (
        query_terms.groupBy(
            pmod(F.hash("query_id"), lit(num_blocks)).alias("block"), "term"
        )
        .agg(collect_set("query_id").alias("query_ids"))
        .join(weights, "term")
        .groupBy("block")
        .applyInArrow(_build_block, _BLOCK_SCHEMA)
    )


def _build_block(terms: pa.Table) -> pa.Table:
    queries_per_term = terms["query_ids"].combine_chunks()
    ids = queries_per_term.flatten().to_numpy()
    query_ids, query_sizes = np.unique(ids, return_counts=True)
    columns = _to_list_columns(
        query_ids=query_ids,
        query_sizes=query_sizes,
        asked=terms["term"].combine_chunks().cast(pa.string()),
        weights=terms["weight"].combine_chunks(),
    )
    by_query = queries_per_term.value_parent_indices().to_numpy()[
        np.argsort(ids, kind="stable")
    ]
    return pa.table(
        {"block": terms["block"][:1], **columns, "query_terms": _pack(by_query)}
    )


@dataclass(frozen=True)
class _ShardScorer:
    k: int
    k1: float
    b: float
    mean_length: float

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run each row's query block against its shard, keeping only the top k between rows."""
        results_by_block: dict[int, dict[int, TopK]] = {}
        for batch in batches:
            for row in batch.to_struct_array():
                block = row["block"].as_py()
                if block not in results_by_block:
                    results_by_block[block] = {
                        query_id: TopK(self.k) for query_id in row["query_ids"].as_py()
                    }
                self._search(row, results_by_block[block].values())
        for results in results_by_block.values():
            sizes = [len(top_k.scores) for top_k in results.values()]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(list(results), sizes),
                    "doc_id": np.concatenate(
                        [top_k.doc_ids for top_k in results.values()]
                    ),
                    "score": np.concatenate(
                        [top_k.scores for top_k in results.values()]
                    ),
                }
            )

    def impacts(
        self, weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        scaled_scores = (
            weights * (self.k1 + 1) / _SCORE_UNIT * counts / (counts + length_norm)
        )
        return np.maximum(scaled_scores.round(), 1).astype(np.uint32)

    def _search(self, row: pa.StructScalar, results: Iterable[TopK]) -> None:
        query_vocab = row["asked"].values
        vocab_indices = (
            pc.index_in(row["terms"].values, query_vocab).fill_null(-1).to_numpy()
        )
        term_mask = vocab_indices >= 0
        if not term_mask.any():
            return
        index = self._index(
            row, term_mask, row["weights"].values.to_numpy()[vocab_indices[term_mask]]
        )
        term_to_list_id = np.full(len(query_vocab), -1)
        term_to_list_id[vocab_indices[term_mask]] = np.arange(term_mask.sum())
        offsets = lengths_to_offsets(row["query_sizes"].values.to_numpy())
        query_terms = _unpack(row["query_terms"], offsets[-1])
        for (start, end), top_k in zip(pairwise(offsets), results):
            list_ids = term_to_list_id[query_terms[start:end]]
            index.search(list_ids[list_ids >= 0], top_k)

    def _index(
        self, shard: pa.StructScalar, term_mask: np.ndarray, weights: np.ndarray
    ) -> BlockMaxIndex:
        """Index the posting lists selected by ``term_mask``, scoring in chunks to limit memory."""
        doc_ids, lengths, sizes = (
            shard[name].values.to_numpy() for name in ("doc_ids", "lengths", "sizes")
        )
        posting_mask = np.repeat(term_mask, sizes)
        docs, counts = (
            _unpack(shard[name], len(posting_mask))[posting_mask]
            for name in ("docs", "counts")
        )
        list_ids = np.repeat(_downcast(np.arange(len(weights))), sizes[term_mask])
        impacts = np.empty(len(docs), np.uint32)
        for start in range(0, len(docs), _CHUNK_POSTINGS):
            chunk = slice(start, start + _CHUNK_POSTINGS)
            impacts[chunk] = self.impacts(
                weights[list_ids[chunk]], counts[chunk], lengths[docs[chunk]]
            )
        return BlockMaxIndex(doc_ids, sizes[term_mask], docs, impacts)
