"""Corpus-wide passage deduplication, based on hashes of text units and sliding word windows.

Digests are grouped across the whole corpus, and the first occurrence by ``doc_id`` and offset is
kept. Consecutive windows are compared in bulk as stretches (see ``word_runs``). They are compared
individually only where different stretches share an anchor, such as at either end of a copied
passage. This finds the same duplicates as grouping every window. The texts are shuffled twice: once
to join with those stretches, and once to join with the spans to remove.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline_outer,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from tillbook.llm.batches import map_texts, lengths_to_offsets, iter_batch_slices
from tillbook.llm.documents import document_key
from tillbook.llm.spans import Span, redact
from tillbook.llm.word_runs import TokenizedTexts
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import Scratch, stage

# Each unit includes its trailing delimiter, so concatenating the units reproduces the text.
UNIT_DELIMITERS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n\s*",
    "sentence": r"\n\s*|[.!?]\S*\s*",
}
# Shorter windows would match common phrases, so a lower ``min_words`` applies only to whole units.
_MIN_WINDOW_WORDS = 20


def remove_duplicate_passages(
    docs: DataFrame, unit: str = "sentence", min_words: int = 20
) -> DataFrame:
    """Return one row per input row with ``doc_id``, deduplicated ``text`` and ``removed`` spans.

    A window is any ``max(min_words, 20)`` consecutive words. Every word in a window that also
    occurs earlier is removed, regardless of unit boundaries. Shorter units that occur earlier are
    also removed if, together with adjacent duplicates, they total at least ``min_words`` words. The
    default unit splits on line breaks and sentence ends. Matching ignores case and whitespace.

    ``removed`` lists each passage's ``start`` and ``end`` as code point offsets into the original
    text. Its ``kept_in`` field is the first document containing one of the passage's windows or,
    if it has none, its longest unit. ``n_removed`` and ``removed_chars`` are the totals.

    Texts are processed in full, regardless of length, and null and blank texts are unchanged. Null
    ids sort last, and ties on id are broken by text hash. Duplicate rows count as one document and
    are not deduplicated against each other. Empty input produces empty output.
    """
    delimiter = re.compile(UNIT_DELIMITERS[unit])
    window_size = max(min_words, _MIN_WINDOW_WORDS)
    segments_col = map_texts(
        lambda texts: _extract_segments(texts.to_pylist(), delimiter, window_size),
        col("text"),
        "array<struct<start: int, end: int, words: int, anchor: bigint, digest: bigint>>",
    )
    texts = docs.select(document_key(), "text")
    with Scratch(docs.sparkSession) as scratch:
        # With a non-outer generator, Spark would rerun the UDF to check that the array is non-empty.
        segments = texts.select("document", inline_outer(segments_col)).filter(
            "digest IS NOT NULL"
        )
        duplicates = _find_duplicate_spans(
            texts, _find_candidate_segments(segments, scratch), window_size, scratch
        )
        passages = stage(_merge_into_passages(duplicates, min_words))

    removed = coalesce("removed", array())
    removed_chars = aggregate(
        removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return texts.join(passages, "document", "left").select(
        "document.doc_id",
        arrow_udf(_remove_spans, "string")("text", "removed").alias("text"),
        size(removed).cast("bigint").alias("n_removed"),
        removed_chars.cast("bigint").alias("removed_chars"),
        removed.alias("removed"),
    )


def _extract_segments(
    texts: list[str], delimiter: re.Pattern, window_size: int
) -> pa.Array:
    """Return each text's segments: its stretches and any units shorter than a window.

    A unit uses its own digest as its anchor. For a stretch, ``words`` is the window size.
    """
    tokenized = TokenizedTexts(texts)
    first_word, n_words = tokenized.units(delimiter)
    short_units = [
        values[n_words < window_size]
        for values in (first_word, n_words, tokenized.digests(first_word, n_words))
    ]
    first_word, n_words, anchor = map(
        np.concatenate, zip(short_units, tokenized.stretches(window_size))
    )
    return _group_structs_by_text(
        tokenized.text_no[first_word],
        len(texts),
        start=tokenized.start[first_word].astype(np.int32),
        end=tokenized.end[first_word + n_words - 1].astype(np.int32),
        words=np.minimum(n_words, window_size).astype(np.int32),
        anchor=anchor,
        digest=tokenized.digests(first_word, n_words),
    )


def _extract_windows(
    texts: list[str], stretches: pa.Array, window_size: int
) -> pa.Array:
    """Return the windows in each text's given stretches, with their parent ``stretch`` digest."""
    text_idx = np.repeat(np.arange(len(texts)), stretches.value_lengths().to_numpy())
    start, end, anchor, digest = (
        field.to_numpy() for field in stretches.flatten().flatten()
    )
    tokenized = TokenizedTexts(
        [texts[i][lo:hi] for i, lo, hi in zip(text_idx, start, end)]
    )
    first_word = tokenized.windows(window_size)
    stretch_idx = tokenized.text_no[first_word]
    return _group_structs_by_text(
        text_idx[stretch_idx],
        len(texts),
        start=(start[stretch_idx] + tokenized.start[first_word]).astype(np.int32),
        end=(start[stretch_idx] + tokenized.end[first_word + window_size - 1]).astype(
            np.int32
        ),
        anchor=anchor[stretch_idx],
        digest=tokenized.digests(first_word, window_size),
        stretch=digest[stretch_idx],
    )


def _group_structs_by_text(
    text_idx: np.ndarray, n_texts: int, **fields: np.ndarray
) -> pa.Array:
    """Combine the field arrays into structs and group them into one list per text."""
    order = np.argsort(text_idx, kind="stable")
    structs = pa.StructArray.from_arrays(
        [field[order] for field in fields.values()], list(fields)
    )
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=n_texts))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def _find_candidate_segments(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Return segments whose anchor occurs more than once. Only these can contain duplicates."""
    with Scratch(segments.sparkSession) as temp_scratch:
        segments = temp_scratch.stage(segments)
        return scratch.stage(_filter_shared_anchors(segments, temp_scratch))


def _filter_shared_anchors(segments: DataFrame, scratch: Scratch) -> DataFrame:
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return lookup_join(segments, scratch.stage(shared_anchors), "anchor")


def _occurrence_sort_key() -> Column:
    return struct(
        isnull("document.doc_id").alias("unnamed"), "document", "start", "end"
    )


def _find_first_occurrences(segments: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence and number of ``occurrences`` of each distinct segment."""
    return segments.groupBy("digest", "anchor", "words").agg(
        F.min(_occurrence_sort_key()).alias("first"), count("*").alias("occurrences")
    )


def _find_later_occurrences(
    segments: DataFrame, first_occurrences: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return segments that also occur earlier, joined to their row in ``first_occurrences``."""
    duplicated = first_occurrences.filter("occurrences > 1").drop(
        "words", "occurrences"
    )
    duplicated = scratch.stage(duplicated.withColumnRenamed("anchor", "first_anchor"))
    return lookup_join(segments, duplicated, "digest").filter(
        (col("anchor") == col("first_anchor"))
        & (_occurrence_sort_key() != col("first"))
    )


def _find_duplicate_spans(
    texts: DataFrame, candidates: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Return duplicate units, stretches and windows, with the original's id in ``kept_in``."""
    first_occurrences = scratch.stage(_find_first_occurrences(candidates))
    differing_stretches = _filter_shared_anchors(
        first_occurrences.filter(col("words") == window_size), scratch
    )
    windows = scratch.stage(
        _explode_segment_windows(texts, differing_stretches, window_size)
    )
    windows = scratch.stage(
        _find_later_occurrences(
            windows, _find_first_occurrences(windows), scratch
        ).drop("digest")
    )
    # A stretch's windows can occur earlier than the first occurrence of the stretch itself.
    earliest_windows = windows.groupBy(col("stretch").alias("digest"), "anchor").agg(
        F.min("first").alias("older")
    )
    duplicates = _find_later_occurrences(
        candidates,
        first_occurrences.join(earliest_windows, ["digest", "anchor"], "left"),
        scratch,
    )
    duplicates = duplicates.withColumn("first", coalesce("older", "first"))
    columns = [
        "document",
        "start",
        "end",
        "words",
        col("first.document.doc_id").alias("kept_in"),
    ]
    return duplicates.select(columns).union(windows.select(columns))


def _explode_segment_windows(
    texts: DataFrame, stretches: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per window in the ``first`` occurrence of each stretch."""

    def extract_batch_windows(batch: pa.Array, batch_stretches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_windows(
                    batch[chunk].to_pylist(), batch_stretches[chunk], window_size
                )
                for chunk in iter_batch_slices(batch)
            ]
        )

    windows_udf = arrow_udf(
        extract_batch_windows,
        "array<struct<start: int, end: int, anchor: bigint, digest: bigint, stretch: bigint>>",
    )
    stretches_by_doc = stretches.groupBy(col("first.document").alias("document")).agg(
        collect_list(struct("first.start", "first.end", "anchor", "digest")).alias(
            "wanted"
        )
    )
    return texts.join(stretches_by_doc, "document").select(
        "document",
        lit(window_size).alias("words"),
        inline_outer(windows_udf("text", "wanted")),
    )


def _merge_into_passages(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent or overlapping spans per ``document``, dropping runs under ``min_words``."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_then_first = struct(-col("words"), isnull("kept_in"), "kept_in")
    return (
        duplicates.repartition("document")
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("document", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            min_by("kept_in", longest_then_first).alias("kept_in"),
            # Words are double-counted only in runs with a window, which already meet min_words.
            F.sum("words").alias("words"),
        )
        .filter(col("words") >= min_words)
        .groupBy("document")
        .agg(
            sort_array(collect_list(struct("start", "end", "kept_in"))).alias("removed")
        )
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def strip_passages(text: str | None, passages: list[dict] | None) -> str | None:
        spans = [
            Span("repeat", passage["start"], passage["end"])
            for passage in passages or ()
        ]
        return redact(text, spans, "") if spans else text

    cleaned_chunks = [
        pa.array(
            map(strip_passages, texts[chunk].to_pylist(), removed[chunk].to_pylist()),
            texts.type,
        )
        for chunk in iter_batch_slices(texts)
    ]
    return pa.chunked_array(cleaned_chunks, texts.type).combine_chunks()
