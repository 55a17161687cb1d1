"""Credential detection using regex rules and inferred grammars of credential formats.

One probabilistic automaton is learned per format from labelled credentials. Each long token is then
scored by the likelihood ratio between its best-matching format and the background models of
non-secret tokens. This detects keys even when no keyword precedes them.

Texts are never truncated. Null texts are treated as empty, null ids and duplicate rows pass
through, and empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    inline,
    inline_outer,
    length,
    lit,
    split,
    transform,
)

from tillbook.llm import credential_formats
from tillbook.llm.automata import (
    STOP_SYMBOL,
    ALPHABET_SIZE,
    Automata,
    infer_automaton,
    build_markov_chain,
)
from tillbook.llm.batches import map_texts
from tillbook.llm.sampling import collect_sample
from tillbook.llm.spans import Rule, Scanner, Span
from tillbook.sources.scratch import Scratch

_KEYWORD_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_RULE = Rule(
    "assign",
    _KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    gate=_KEYWORD_PATTERN,
    accept=lambda match: len(match[2]) >= 8,
)
RULES = (
    ASSIGNMENT_RULE,
    Rule("access", "AKIA[A-Z0-9]{12,}", gate="AKIA"),
    Rule("hex", "[0-9a-f]{32,}", gate="[0-9a-f]{32}"),
)
INTERNAL_FORMAT = "house_format"

_CANDIDATE_RULE = Rule(
    "candidate", r"[\w+/][\w+/.-]{14,}[\w+/-]=*", gate=r"[\w+/.-]{16}"
)
_EXAMPLE_LENGTH_RANGE = (16, 256)
_MIN_EXAMPLES = 10


@dataclass(frozen=True)
class SecretScanner(Scanner):
    """Credential scanner. ``automata`` holds one model per format, then the background models."""

    formats: tuple[str, ...]
    automata: Automata
    least_bits: float

    rules = RULES

    def model_spans(self, texts: pa.Array) -> list[tuple[int, Span]]:
        candidates = list(_CANDIDATE_RULE.matches(texts))
        log_likelihoods = self.automata.log_likelihood(
            [match[0] for _, match in candidates]
        )
        secret_scores, background_scores = np.split(
            log_likelihoods, [len(self.formats)], axis=1
        )
        secret_mask = (
            secret_scores.max(axis=1) - background_scores.max(axis=1) >= self.least_bits
        )
        return [
            (row, Span(self.formats[format_index], *match.span()))
            for (row, match), format_index, is_secret in zip(
                candidates, secret_scores.argmax(axis=1), secret_mask
            )
            if is_secret
        ]


def train_secret_scanner(
    docs: DataFrame,
    labelled_examples: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = 500,
    threshold_bits: float = 20.0,
) -> SecretScanner:
    """Train a scanner on public formats, any ``labelled_examples`` and the corpus's own secrets.

    Values assigned to a password or key in the corpus serve as positive examples: up to
    ``max_examples`` of them, 16 to 256 characters long, train the ``house_format`` model. A
    background model is fitted on all other distinct long tokens. A token is reported if it is at
    least ``2 ** threshold_bits`` times as likely under a format as under the background models.
    """
    long_tokens = map_texts(
        _extract_long_tokens,
        col("text"),
        "array<struct<token: string, assigned: boolean>>",
    )
    with Scratch(docs.sparkSession) as scratch:
        by_token = docs.select(inline_outer(long_tokens)).groupBy("token")
        tokens = scratch.stage(by_token.agg(F.max("assigned").alias("assigned")))
        assigned = tokens.filter(
            col("assigned") & length("token").between(*_EXAMPLE_LENGTH_RANGE)
        )
        examples = [row.token for row in collect_sample(assigned, max_examples)]
        bigram_counts = _count_symbol_bigrams(tokens.filter(~col("assigned")))

    custom_examples = dict(labelled_examples or {})
    if len(examples) >= _MIN_EXAMPLES:
        custom_examples[INTERNAL_FORMAT] = examples
    formats = _infer_public_formats() | {
        name: infer_automaton(samples) for name, samples in custom_examples.items()
    }
    background_models = [
        credential_formats.build_non_secret_model(),
        build_markov_chain(bigram_counts + 0.5),
    ]
    return SecretScanner(
        tuple(formats),
        Automata.side_by_side([*formats.values(), *background_models]),
        threshold_bits,
    )


@cache
def _infer_public_formats() -> dict[str, Automata]:
    return {
        name: infer_automaton(samples)
        for name, samples in credential_formats.generate_synthetic_credentials().items()
    }


def _extract_long_tokens(texts: pa.Array) -> list[list[tuple[str, bool]]]:
    tokens = [[] for _ in range(len(texts))]
    for row, match in _CANDIDATE_RULE.matches(texts):
        tokens[row].append((match[0], False))
    for row, match in ASSIGNMENT_RULE.matches(texts):
        tokens[row].append((match[2], True))
    return tokens


def _count_symbol_bigrams(tokens: DataFrame) -> np.ndarray:
    """Return the bigram count matrix. Tokens are ASCII, which bounds the rows collected."""
    stop = array(lit(STOP_SYMBOL))
    bigrams = (
        tokens.select(
            transform(split("token", ""), lambda char: F.ascii(char)).alias("symbols")
        )
        .select(
            concat(stop, "symbols").alias("before"),
            concat("symbols", stop).alias("after"),
        )
        .select(inline(arrays_zip("before", "after")))
    )
    counts = np.zeros((ALPHABET_SIZE, ALPHABET_SIZE))
    for before, after, count in bigrams.groupBy("before", "after").count().collect():
        counts[before, after] = count
    return counts
