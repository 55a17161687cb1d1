"""Labelled text spans. Offsets are zero-based code point indices, with an exclusive end."""

import re
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from tillbook.llm.batches import map_texts

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """Regex rule that finds the leftmost, non-overlapping ``pattern`` matches passing ``accept``.

    ``gate`` is a cheap prefilter regex that must match every text containing such a span. It is
    vectorized over the batch, so most texts skip the full search.
    """

    kind: str
    pattern: str
    gate: str
    accept: Callable[[re.Match], bool] = bool

    def matches(self, texts: pa.Array) -> Iterable[tuple[int, re.Match]]:
        """Yield ``(row index, match)`` for each accepted match in the batch."""
        pattern = re.compile(self.pattern, re.ASCII)
        is_candidate = pc.match_substring_regex(texts, self.gate).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(is_candidate).tolist():
            yield from (
                (row, m) for m in pattern.finditer(texts[row].as_py()) if self.accept(m)
            )


class Scanner(ABC):
    """Base scanner: spans from ``rules`` are always kept, and a bounded-size model adds more."""

    rules: ClassVar[Sequence[Rule]]

    @abstractmethod
    def model_spans(self, texts: pa.Array) -> Iterable[tuple[int, Span]]:
        """Return ``(row index, span)`` for each span the model detects in the batch."""

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the detected ``spans`` for each input row."""
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(self)
        spans = map_texts(
            lambda texts: broadcast_scanner.value.find(texts), col("text"), SPANS_TYPE
        )
        return docs.select("doc_id", spans.alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span in ``text`` with ``[kind]``. Null texts stay null."""
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(self)

        def redact_batch(texts: pa.Array) -> list[str | None]:
            texts_with_spans = zip(texts, broadcast_scanner.value.find(texts))
            return [
                redact(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]

        return docs.withColumn(
            "text", coalesce(map_texts(redact_batch, col("text"), "string"), "text")
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans sorted by start, with ties in rule order, model spans last."""
        rule_spans, predicted_spans = (
            [[] for _ in range(len(texts))] for _ in range(2)
        )
        for rule in self.rules:
            for row, match in rule.matches(texts):
                rule_spans[row].append(Span(rule.kind, *match.span()))
        for row, span in self.model_spans(texts):
            predicted_spans[row].append(span)
        return list(map(_add_uncovered_spans, rule_spans, predicted_spans))


def _add_uncovered_spans(spans: list[Span], more: list[Span]) -> list[Span]:
    """Return ``spans`` plus those in ``more`` not contained in any of them, sorted by start."""
    spans = sorted(spans, key=attrgetter("start"))
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    uncovered = [
        span for span in more if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(spans + uncovered, key=attrgetter("start"))


def redact(text: str, spans: Iterable[Span], marker: str = "[{kind}]") -> str:
    """Replace each span with a marker. Spans must be sorted; overlapping spans share one marker."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker.format(kind=kind)]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def summarise_spans(scan_results: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return per-rule and model span counts, a hash of rule spans, and ``spans`` as a string."""
    kinds = [rule.kind for rule in rules]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))
        )
        return array_join(span_strings, ",")

    return scan_results.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (size("spans") - size(filter_by_kind(*kinds))).cast("bigint").alias("n_model"),
    )
