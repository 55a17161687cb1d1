"""Language identification from averaged, hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (EACL 2017). It
is trained by stochastic gradient descent on a bounded sample of labelled passages, 20% of which is
held out for calibration so that a confidence threshold bounds the probability of an error.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tillbook.llm.batches import map_texts
from tillbook.llm.characters import LETTER, Characters, combine
from tillbook.llm.sampling import collect_sample, sample_rows
from tillbook.sources.scratch import stage

UNDETERMINED = "und"

_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_MAX_NGRAM_LENGTH = 4
_PASSAGE_CHARS = 240
_EPOCHS, _BATCH, _LEAST_STEPS = 3, 32, 300
_EMBEDDING_RATE, _OUTPUT_RATE = 20.0, 0.002
_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The hash bucket count fixes its size at 8 MB for any training data."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    # Logits are multiplied by scale * subword_count ** growth, as longer texts give more evidence.
    scale: float = 1.0
    growth: float = 0.0
    threshold: float = 0.0

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the most likely ``lang_pred``, its ``score`` and a ``rejected`` flag.

        Texts are never truncated. A null text, or one without letters, is predicted as ``und`` with
        score 0 and rejected. Ties go to the first language alphabetically. A model trained on no
        labelled text predicts ``und`` for everything, but does not reject texts that contain
        letters.
        """
        # Averaging and the output layer are both linear, so fuse the output layer into the
        # embeddings when that reduces their dimension.
        should_fuse = len(self.languages) < _EMBEDDING_DIM
        fused_model = replace(
            self,
            embeddings=self.embeddings @ self.output,
            output=np.eye(len(self.output.T)),
        )
        broadcast_model = spark.sparkContext.broadcast(
            fused_model if should_fuse else self
        )
        return map_texts(
            lambda texts: broadcast_model.value._verdicts(texts),
            text,
            "struct<lang_pred: string, score: double, rejected: boolean>",
        )

    def _verdicts(self, texts: pa.Array) -> list[tuple[str, float, bool]]:
        logits, counts = self._logits(texts.to_pylist())
        if not self.languages:
            return [(UNDETERMINED, 0.0, not count) for count in counts]
        probs = self._chances(logits, counts)
        return [
            (
                (self.languages[lang_idx], score, score < self.threshold)
                if count
                else (UNDETERMINED, 0.0, True)
            )
            for lang_idx, score, count in zip(
                probs.argmax(1), probs.max(1).round(6).tolist(), counts
            )
        ]

    def _logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        subwords = _SubwordFeatures(texts)
        return subwords.average(self.embeddings) @ self.output, subwords.counts

    def _chances(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # Clip the counts so confidence is not extrapolated beyond the calibrated text lengths.
        length_factor = (
            np.clip(counts, 1, _PASSAGE_CHARS * _MAX_NGRAM_LENGTH) ** self.growth
        )
        return _softmax(logits * (self.scale * length_factor)[:, None])


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 2000,
    max_passages: int = 6000,
    threshold: float = 0.55,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows where either is null.

    Up to ``max_documents`` full texts are split into passages, of which up to ``max_passages`` are
    used. Both samples are balanced across languages. The model rejects a text if the calibrated
    probability of its predicted language is below ``threshold``.
    """
    documents = stage(
        sample_rows(labelled_df.select("lang", "text"), max_documents, "lang")
    )
    passages_col = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}"), 0
    )
    sample = collect_sample(
        documents.select("lang", explode(passages_col)), max_passages, "lang"
    )

    rng = np.random.default_rng(0)
    sample = [sample[i] for i in rng.permutation(len(sample))]
    languages = tuple(sorted({lang for lang, _ in sample}))
    labels = np.array([languages.index(lang) for lang, _ in sample], int)
    passages = [passage for _, passage in sample]
    n_holdout = len(sample) // 5
    model = _fit_model(languages, passages[n_holdout:], labels[n_holdout:], rng)
    model = replace(model, threshold=threshold)
    return (
        _calibrate_temperature(model, passages[:n_holdout], labels[:n_holdout])
        if n_holdout
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the prediction for every row, including duplicates and null ids."""
    prediction = model.predict(docs.sparkSession, col("text"))
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows whose text the model rejects, leaving the other rows unchanged."""
    return docs.filter(~model.predict(docs.sparkSession, col("text"))["rejected"])


class _SubwordFeatures:
    """Hashed character n-grams of each word, with both word boundaries treated as characters.

    ``buckets`` has one row per n-gram length and one column per character. Bucket 0 is padding for
    positions without an n-gram, and its embedding stays zero.
    """

    def __init__(self, texts: Sequence[str]):
        characters = Characters.of(texts)
        self._breaks = characters.breaks
        n_chars = self._breaks[-1]
        is_letter = np.pad(characters.kinds >= LETTER, (0, _MAX_NGRAM_LENGTH))
        codes = np.pad(
            characters.codes, (0, _MAX_NGRAM_LENGTH)
        ) * is_letter + np.uint32(1)
        self.buckets = np.empty((_MAX_NGRAM_LENGTH, n_chars), np.uint32)
        hashes = 0
        within_word = np.ones(n_chars, bool)
        ngram_counts = np.zeros(n_chars, np.uint8)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = combine(hashes, codes[offset : offset + n_chars])
            if offset > 1:
                within_word &= is_letter[offset - 1 : offset - 1 + n_chars]
            is_valid = (
                within_word
                if offset > 1
                else is_letter[:n_chars] | is_letter[offset : offset + n_chars]
            )
            self.buckets[offset] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * is_valid
            ngram_counts += is_valid
        self.counts = np.add.reduceat(ngram_counts, self._breaks[:-1], dtype=np.int64)

    def average(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        totals = np.zeros((len(self.counts), embeddings.shape[1]))
        for total, start, end in zip(totals, self._breaks, self._breaks[1:]):
            for batch_start in range(start, end, _CHARS_PER_BATCH):
                buckets = self.buckets[
                    :, batch_start : min(end, batch_start + _CHARS_PER_BATCH)
                ].ravel()
                total += np.ones(len(buckets), np.float32) @ embeddings.take(
                    buckets, axis=0
                )
        return totals / np.maximum(self.counts, 1)[:, None]

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the active bucket ids and a text-by-bucket matrix of relative frequencies."""
        text_idx = np.repeat(np.arange(len(self.counts)), np.diff(self._breaks))
        length_idx, char_idx = np.nonzero(self.buckets)
        bucket_ids, column_idx = np.unique(
            self.buckets[length_idx, char_idx], return_inverse=True
        )
        bucket_counts = np.bincount(
            text_idx[char_idx] * len(bucket_ids) + column_idx,
            None,
            len(self.counts) * len(bucket_ids),
        )
        return (
            bucket_ids,
            bucket_counts.reshape(len(self.counts), -1)
            / np.maximum(self.counts, 1)[:, None],
        )


def _fit_model(
    languages: tuple[str, ...],
    passages: list[str],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    # Initialise embeddings to zero so subwords unseen in training do not favour any language.
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, _EMBEDDING_DIM), np.float32)
    output = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, len(languages))
    ).astype(np.float32)
    steps = max(_LEAST_STEPS, _EPOCHS * len(passages) // _BATCH) if passages else 0
    for decay in np.linspace(1, 0, steps, endpoint=False):
        batch = rng.integers(len(passages), size=min(_BATCH, len(passages)))
        bucket_ids, frequencies = _SubwordFeatures(
            [passages[i] for i in batch]
        ).shares()
        hidden = frequencies @ embeddings[bucket_ids]
        error = _softmax(hidden @ output)
        error[np.arange(len(batch)), labels[batch]] -= 1
        embeddings[bucket_ids] -= (
            decay * _EMBEDDING_RATE * frequencies.T @ (error @ output.T)
        )
        output -= decay * _OUTPUT_RATE * hidden.T @ error
    return LanguageModel(languages, embeddings, output)


def _calibrate_temperature(
    model: LanguageModel, passages: list[str], labels: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature to minimise log loss on held-out passages of several lengths."""
    lengths = (_PASSAGE_CHARS // 30, _PASSAGE_CHARS // 8, _PASSAGE_CHARS)
    logits, counts = model._logits(
        [passage[:length] for length in lengths for passage in passages]
    )
    labels = np.tile(labels, len(lengths))

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate._chances(logits, counts)[np.arange(len(labels)), labels]
        return -np.log(label_probs + 1e-9).mean()

    grid = [
        (s, g) for s in np.geomspace(0.01, 1, 25).tolist() for g in (0.0, 0.25, 0.5)
    ]
    return min(
        (replace(model, scale=scale, growth=growth) for scale, growth in grid),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
