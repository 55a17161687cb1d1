"""PII detection using regex rules and a skip-chain conditional random field (CRF).

The rules detect strictly formatted values: emails, IP addresses, card numbers and international
phone numbers. The model detects PII that depends on context. Its skip edges link a capitalised word
to its other mentions in the document, so a name introduced once is also detected elsewhere.

Texts are scanned in full, regardless of length. Null text is treated as empty, null ids and
duplicate rows pass through, and empty input produces empty output.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all

from tillbook.llm import pii_examples
from tillbook.llm.characters import CAPITAL, DIGIT, LETTER, MARK, SPACE, Tokens, combine
from tillbook.llm.crf import FEATURE_BITS, SkipChainCrf, TokenGraph, fit_crf
from tillbook.llm.sampling import collect_sample, sample_rows
from tillbook.llm.spans import Rule, Scanner, Span
from tillbook.sources.scratch import stage

LABELS = ("outside", "name", "address", "local_phone", "birth_date", "identifier")

# Maximum feature context, in tokens. Only mentions further apart than this need a skip edge.
_CONTEXT_WINDOW = 4
_TEXTS_PER_STEP = 10


def _digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: re.Match) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


# The first two patterns avoid retrying a long run of letters or digits at every offset.
RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        gate=r"@[A-Za-z0-9-]+\.",
        accept=lambda match: match[1] is not None,
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        gate=r"(\.[0-9]+){3}",
        accept=_is_ip_address,
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        gate=r"([ -]?[0-9]){12}",
        accept=_is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        gate=r"\+[0-9]",
        accept=lambda match: 9 <= len(_digits(match)) <= 15,
    ),
)


@dataclass(frozen=True)
class PiiScanner(Scanner):
    """PII scanner with a fitted CRF (6 MB) and a minimum mean confidence for reporting spans."""

    crf: SkipChainCrf
    least_confidence: float = 0.8

    rules = RULES

    def model_spans(self, texts: pa.Array) -> list[tuple[int, Span]]:
        tokens = Tokens.of(texts.to_pylist())
        if not len(tokens):
            return []
        graph = build_token_graph(tokens)
        marginals = self.crf.marginals(graph)
        labels = marginals.argmax(axis=0)
        starts = np.union1d(graph.firsts, np.flatnonzero(np.diff(labels)) + 1)
        ends = np.append(starts[1:], len(tokens))
        confidence = np.add.reduceat(marginals.max(axis=0), starts) / (ends - starts)
        is_confident_pii = (labels[starts] > 0) & (confidence >= self.least_confidence)
        return [
            (
                tokens.text_no[start],
                Span(
                    LABELS[labels[start]],
                    int(tokens.start[start]),
                    int(tokens.end[end - 1]),
                ),
            )
            for start, end in zip(starts[is_confident_pii], ends[is_confident_pii])
        ]


def train_pii_scanner(
    docs: DataFrame, max_passages: int = 3000, n_texts: int = 2000
) -> PiiScanner:
    """Train a scanner on ``n_texts`` synthetic examples mixed with passages from the corpus.

    The passages serve as in-domain negative examples. At most ``max_passages`` passages with no
    digit or at sign are sampled, from up to a third as many documents.
    """
    texts = stage(sample_rows(docs.select("text"), max_passages // 3))
    passages = regexp_extract_all("text", lit(r"(?s)(?<!\S)\S.{0,200}(?<=\S)(?!\S)"), 0)
    candidates = texts.select(explode(passages).alias("passage")).filter(
        "passage NOT RLIKE '[0-9@]'"
    )
    sampled_passages = [row.passage for row in collect_sample(candidates, max_passages)]
    return fit_pii_scanner(
        list(pii_examples.generate_labelled_texts(sampled_passages, n_texts))
    )


def fit_pii_scanner(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiScanner:
    """Fit a scanner to non-blank texts and their PII spans, whose kinds must be in ``LABELS``."""
    batches = []
    for offset in range(0, len(examples), _TEXTS_PER_STEP):
        texts, spans_by_text = zip(*examples[offset : offset + _TEXTS_PER_STEP])
        tokens = Tokens.of(texts)
        labels = np.zeros(len(tokens), int)
        for text_idx, spans in enumerate(spans_by_text):
            for kind, start, end in spans:
                in_span = (
                    (tokens.text_no == text_idx)
                    & (tokens.start >= start)
                    & (tokens.end <= end)
                )
                labels[in_span] = LABELS.index(kind)
        batches.append((build_token_graph(tokens), labels))
    return PiiScanner(fit_crf(batches, len(LABELS)))


def build_token_graph(tokens: Tokens) -> TokenGraph:
    """Build the CRF input graph from context word features, shape features and skip edges."""
    text_starts = np.flatnonzero(np.diff(tokens.text_no, prepend=-1))
    skip_edges = _skip_edges(tokens)
    return TokenGraph(_extract_features(tokens, skip_edges), text_starts, skip_edges)


def _extract_features(tokens: Tokens, skip_edges: np.ndarray) -> np.ndarray:
    length = (tokens.end - tokens.start).astype(np.uint32)
    # The shape uses the character for punctuation, length for numbers and bucketed length for words.
    length_bucket = np.where(
        tokens.last == DIGIT, np.minimum(length, 24), np.minimum(length, 4) // 2
    )
    shapes = _combine_hashes(
        0,
        tokens.first,
        tokens.last,
        np.where(tokens.first == MARK, tokens.word, length_bucket),
        tokens.before == SPACE,
    )

    def shift_by_offsets(values: np.ndarray, offsets: range) -> dict[int, np.ndarray]:
        positions = np.arange(len(values)) + _CONTEXT_WINDOW * (tokens.text_no + 1)
        padded = np.zeros(positions[-1] + _CONTEXT_WINDOW, np.uint32)
        padded[positions] = values
        return {offset: padded[positions + offset] for offset in offsets}

    def gather_skip_neighbours(values: np.ndarray) -> Iterator[np.ndarray]:
        for src, dst in (skip_edges, skip_edges[::-1]):
            linked, first_edge = np.unique(src, return_index=True)
            neighbour_values = np.zeros_like(values)
            neighbour_values[linked] = values[dst[first_edge]]
            yield neighbour_values

    word = shift_by_offsets(tokens.word, range(-3, 3))
    shape = shift_by_offsets(shapes, range(-2, 3))
    templates = [
        (word[0],),
        (shape[0],),
        *((word[offset], shape[0]) for offset in (-2, -1, 1, 2)),
        (word[-2], word[-1], shape[0]),
        (word[-3], word[-2], shape[-1], shape[0]),
        (shape[-1], shape[0], shape[1]),
        (shape[-2], shape[-1], shape[0]),
        (shape[0], shape[1], shape[2]),
        # Each endpoint of a skip edge also gets the words preceding the other endpoint as features.
        *zip(gather_skip_neighbours(word[-1])),
        *zip(gather_skip_neighbours(word[-2])),
        *zip(gather_skip_neighbours(_combine_hashes(0, word[-2], word[-1]))),
    ]
    hashes = [
        _combine_hashes(template_id, *parts)
        for template_id, parts in enumerate(templates, 1)
    ]
    return np.stack(hashes) >> (32 - FEATURE_BITS)


def _combine_hashes(seed: int, *parts: np.ndarray) -> np.ndarray:
    return reduce(combine, parts, np.uint32(seed))


def _skip_edges(tokens: Tokens) -> np.ndarray:
    """Return edges from capitalised tokens to distant case-insensitive matches in the same text.

    Each mention is linked to the first capitalised mention, where a person is usually introduced.
    Each capitalised mention is also linked to the previous one. This keeps the number of edges
    linear in the text length.
    """

    def mention_key(indices: np.ndarray) -> np.ndarray:
        return tokens.text_no[indices] << 32 | tokens.word[indices]

    mentions, lowercase = (
        np.flatnonzero(tokens.first == kind) for kind in (CAPITAL, LETTER)
    )
    mentions = mentions[np.argsort(mention_key(mentions), kind="stable")]
    keys = mention_key(mentions)
    lowercase_keys = mention_key(lowercase)
    first_idx = keys.searchsorted(keys)
    idx = np.arange(len(keys))
    to_first = mentions[np.stack([first_idx, idx])[:, idx > first_idx]]
    to_previous = mentions[np.stack([idx - 1, idx])[:, idx > first_idx + 1]]
    capitalised_idx = keys.searchsorted(lowercase_keys)
    has_match = np.append(keys, -1)[capitalised_idx] == lowercase_keys
    to_capitalised = np.stack(
        [mentions[capitalised_idx[has_match]], lowercase[has_match]]
    )
    edges = np.concatenate([to_first, to_previous, to_capitalised], axis=1)
    return edges[:, np.abs(edges[1] - edges[0]) > _CONTEXT_WINDOW]
