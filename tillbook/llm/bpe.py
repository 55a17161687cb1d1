"""Byte-level BPE, with merging and decoding implemented as Spark higher-order functions.

Each task dictionary-encodes its words. A word's bytes are emitted only with the first text that
contains it, where a fold applies the ranked merges from a literal map. The task then expands each
text's word indices into token ids. Each word is therefore merged once per task, with no shuffle.
"""

import base64
import json
import os
from collections.abc import Callable, Generator, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from tillbook.llm.batches import (
    lengths_to_offsets,
    configure_python_workers,
    concat_ranges,
    iter_batch_slices,
)
from tillbook.llm.bpe_words import build_joinable_pair_mask, pretokenize
from tillbook.llm.documents import text_or_empty
from tillbook.operators.joins import estimate_input_bytes

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_TASK_BYTES = 128 << 20
_BLOCK_BYTES = 8 << 20
_BATCH_BYTES = 1 << 19
_LONG_WORD_THRESHOLD = 48
_BUCKET_STRIDE = 769


class Vocabulary:
    """A mapping from token bytes to rank. The rank is both the token id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self.ranks = ranks
        self._size = 1 << max(ranks.values()).bit_length()

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as ranks_file:
            entries = [line.split() for line in ranks_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to bytes. Null returns null; an unknown id is an error."""
        tokens_by_id = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = base64.b64encode(token).decode()
        # Cast to strings to concatenate in one pass. The casts neither validate nor alter bytes.
        token_lookup = _folded_literal(tokens_by_id, "array<binary>").cast(
            "array<string>"
        )
        decoded = concat_ws(
            "", transform(token_ids, lambda token_id: token_lookup[token_id])
        )
        return when(isnotnull(token_ids), decoded.cast("binary"))

    def encode_word(self, word: Column) -> Column:
        """Encode one word, given as an array of signed bytes, into token ids.

        Repeatedly merges the lowest-ranked adjacent pair, leftmost first, until no merge applies.
        """
        byte_ids = _folded_literal(
            [self.ranks[bytes([value])] for value in range(256)], "array<int>"
        )
        initial_ids = transform(word, lambda byte: byte_ids[byte.bitwiseAND(255)])

        def make_state(ids: Column, done: bool) -> Column:
            return struct(ids.alias("ids"), lit(done).alias("done"))

        def merge_step(ids: Column) -> Column:
            return _bind_once(
                self._pair_ranks(ids),
                lambda ranks: when(
                    isnull(array_min(ranks)), make_state(ids, True)
                ).otherwise(make_state(_merge_best_pair(ids, ranks), False)),
            )

        return aggregate(
            word,
            make_state(initial_ids, False),
            lambda acc, _: when(acc["done"], acc).otherwise(merge_step(acc["ids"])),
            lambda acc: acc["ids"],
        )

    def _pair_ranks(self, ids: Column) -> Column:
        """Return the rank of merging each id with the next one, or null if there is no such merge."""
        # Spark map lookups are linear scans, so the ranks are bucketed into an array of very small
        # maps. The bucket and the left id together determine the right id.
        buckets = [{} for _ in range(self._size)]
        for token, rank in self.ranks.items():
            for split_pos in range(1, len(token)):
                left_id, right_id = self.ranks.get(token[:split_pos]), self.ranks.get(
                    token[split_pos:]
                )
                if left_id is not None and right_id is not None:
                    buckets[(left_id * _BUCKET_STRIDE + right_id) % self._size][
                        left_id
                    ] = rank
        merges = _folded_literal(
            [bucket or None for bucket in buckets], "array<map<string, int>>"
        )
        merges = merges.cast("array<map<int, int>>")

        def lookup_rank(left_id: Column, pos: Column) -> Column:
            bucket = (left_id * _BUCKET_STRIDE + get(ids, pos + 1)).bitwiseAND(
                self._size - 1
            )
            return merges[bucket][left_id]

        return transform(ids, lookup_rank)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, remembered_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize each text without truncation, returning ``doc_id`` and ``token_ids`` per input row.

    There are no special tokens. Null or empty texts produce no tokens, null ids and duplicate rows
    are preserved, and empty input gives empty output. A task resets its word dictionary once it
    exceeds ``remembered_bytes``, which bounds memory usage without affecting the result.
    """
    configure_python_workers()
    # Coalesce small partitions: the more text a task sees, the higher its dictionary hit rate.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(docs) // _TASK_BYTES,
    )
    joinable_mask = build_joinable_pair_mask(vocabulary.ranks)
    dict_encoded_df = (
        docs.coalesce(num_partitions)
        .select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .mapInArrow(
            lambda batches: _dictionary_encode_words(
                batches, joinable_mask, remembered_bytes
            ),
            "doc_id bigint, words binary, known int, new_words array<array<tinyint>>",
        )
    )
    bpe_encoded_df = dict_encoded_df.withColumn(
        "new_words", transform("new_words", vocabulary.encode_word)
    )
    return bpe_encoded_df.mapInArrow(
        _expand_to_token_ids, "doc_id bigint, token_ids array<int>"
    )


def _folded_literal(value: list, data_type: str) -> Column:
    """Build one constant-folded literal; an expression per entry would overwhelm the planner."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _merge_best_pair(ids: Column, ranks: Column) -> Column:
    """Merge the lowest-ranked pair. In long words, merge all of its occurrences in one step.

    Those occurrences would be merged next anyway, because a token ranks after its parts. This
    avoids taking one step per byte on long runs of a single character.
    """

    def merge_first(pos: Column) -> Column:
        return transform(
            F.slice(ids, 2, _LONG_WORD_THRESHOLD),
            lambda next_id, i: when(i < pos, ids[i])
            .when(i > pos, next_id)
            .otherwise(ranks[i]),
        )

    def serialize(values: Column) -> Column:
        return concat(
            lit("<"), array_join(values.cast("array<string>"), "><"), lit(">")
        )

    def merge_all(pos: Column) -> Column:
        pair = F.slice(ids, pos + 1, 2)
        token = array(ranks[pos])
        replaced = replace(serialize(ids), serialize(pair), serialize(token))
        return regexp_extract_all(replaced, lit("[0-9]+"), 0).cast("array<int>")

    return _bind_once(
        array_position(ranks, array_min(ranks)).cast("int") - 1,
        lambda pos: when(size(ids) < _LONG_WORD_THRESHOLD, merge_first(pos)).otherwise(
            merge_all(pos)
        ),
    )


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], joinable_mask: np.ndarray, remembered_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode each text as packed word indices, with the prior dictionary size and its new words."""
    dictionary = pa.array([], pa.binary())
    for batch in batches:
        for block_slice in iter_batch_slices(batch["text"], _BLOCK_BYTES):
            dictionary = (
                dictionary if dictionary.nbytes <= remembered_bytes else dictionary[:0]
            )
            dictionary = yield from _dictionary_encode_block(
                batch[block_slice], joinable_mask, dictionary
            )


def _dictionary_encode_block(
    block: pa.RecordBatch, joinable_mask: np.ndarray, dictionary: pa.Array
) -> Generator[pa.RecordBatch, None, pa.Array]:
    """Yield the block's dictionary-encoded rows and return ``dictionary`` plus the new words."""
    chunks = [
        block[row_slice] for row_slice in iter_batch_slices(block["text"], _BATCH_BYTES)
    ]
    word_arrays, word_counts = zip(
        *(pretokenize(chunk["text"].to_pylist(), joinable_mask) for chunk in chunks)
    )
    # Arrow assigns dictionary indices in order of first appearance.
    local_encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    global_to_local = pc.index_in(dictionary, local_encoded.dictionary)
    local_to_global = np.full(len(local_encoded.dictionary), -1, np.int32)
    local_to_global[global_to_local.drop_null()] = np.flatnonzero(
        global_to_local.is_valid()
    )
    is_new = local_to_global < 0
    local_to_global[is_new] = len(dictionary) + np.arange(is_new.sum())

    word_indices = local_to_global[local_encoded.indices]
    text_offsets = lengths_to_offsets(np.concatenate(word_counts))
    dictionary_sizes = np.maximum.accumulate(
        np.insert(word_indices + 1, 0, len(dictionary))
    )[text_offsets]
    new_words = local_encoded.dictionary.filter(is_new)
    data = np.frombuffer(new_words.buffers()[2] or b"", np.int8)
    new_word_bytes = pa.ListArray.from_arrays(
        lengths_to_offsets(pc.binary_length(new_words)), data
    )
    output_batch = pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "words": [
                indices.tobytes()
                for indices in np.split(word_indices, text_offsets[1:-1])
            ],
            "known": dictionary_sizes[:-1],
            "new_words": pa.ListArray.from_arrays(
                dictionary_sizes - len(dictionary), new_word_bytes
            ),
        }
    )
    yield from (
        output_batch[row_slice]
        for row_slice in iter_batch_slices(output_batch["words"], _BATCH_BYTES)
    )
    return pa.concat_arrays([dictionary, new_words])


def _expand_to_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand word indices to token ids. Word ``n`` maps to ``ids[offsets[n]:offsets[n + 1]]``."""
    ids = np.empty(0, np.int32)
    offsets = np.zeros(1, np.int64)
    for batch in batches:
        new_words = batch["new_words"].flatten()
        # Find each row's base index into the cached words, as the dictionary may have been reset.
        base_indices = (
            len(offsets)
            - 1
            + lengths_to_offsets(pc.list_value_length(batch["new_words"]))[:-1]
        )
        base_indices -= batch["known"].to_numpy()
        offsets = np.concatenate(
            [
                offsets[:-1],
                len(ids) + lengths_to_offsets(pc.list_value_length(new_words)),
            ]
        )
        ids = np.concatenate([ids, new_words.flatten().to_numpy()])
        for row_slice in iter_batch_slices(batch["words"], _BATCH_BYTES):
            packed_rows = batch["words"][row_slice].to_pylist()
            word_counts = [len(packed) // 4 for packed in packed_rows]
            word_indices = np.frombuffer(b"".join(packed_rows), np.int32) + np.repeat(
                base_indices[row_slice], word_counts
            )
            starts = offsets[word_indices]
            lengths = offsets[word_indices + 1] - starts
            token_ids = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths)[lengths_to_offsets(word_counts)],
                ids[concat_ranges(starts, lengths)],
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "token_ids": token_ids}
            )
        num_evicted = offsets[base_indices[-1]]
        ids = ids[num_evicted:]
        offsets = offsets[base_indices[-1] :] - num_evicted
