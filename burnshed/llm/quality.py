"""A document quality classifier built on random-indexing word vectors.

Each word has a sparse random index vector determined by its hash. Summing the index vectors of a word's neighbours over
the corpus gives its context vector, which is similar for words used in similar contexts (Sahlgren 2005). A document's
word vectors are pooled and scored by a two-layer network, whose logits are calibrated by temperature scaling.

Tokenization preserves case and treats a run of punctuation or line breaks as a word, since both are strong quality
signals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.llm.learning import (
    Adam,
    SampleLimits,
    collect_labelled_sample,
    iter_minibatches,
    sigmoid,
)
from burnshed.llm.texts import (
    limit_arrow_batch_size,
    iter_text_batches,
    with_text_columns,
)
from burnshed.llm.words import ALPHANUMERIC_OR_PUNCTUATION, TokenizedTexts

_BLOCK_WORDS = 4_096
_NEIGHBOUR_LAGS = (1, 2)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the word vectors, the network and training.

    Words are hashed into ``buckets``, which bounds the size of the vector table. An index vector has ``nonzeros``
    entries of 1 or -1, and the context window covers ``window`` words on each side. The temperature is fitted on
    out-of-fold logits from cross-validation with ``folds`` folds.
    """

    buckets: int = 1 << 15
    dimensions: int = 64
    nonzeros: int = 4
    window: int = 1
    hidden_units: int = 32
    sample: SampleLimits = SampleLimits()
    folds: int = 4
    steps: int = 1_000
    batch_rows: int = 128
    rate: float = 0.01
    weight_decay: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class _QualityNetwork:
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.activations(features) @ self.output + self.output_bias

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        activations = self.activations(features)
        logit_grad = (
            sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        hidden_grad = logit_grad[:, None] * self.output * (activations > 0)
        return [
            features.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ activations,
            logit_grad.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: word vectors indexed by bucket, the network, and the temperature that divides its logits."""

    vectors: np.ndarray
    network: _QualityNetwork
    temperature: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is high quality.

        A null, empty or blank text scores 0. Rows are scored independently, so duplicate rows and null ids pass
        through. An existing ``score`` column is overwritten and all others are preserved.
        """
        return with_text_columns(
            docs, lambda texts: {"score": self.probabilities(texts)}, "score double"
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality. Results do not depend on how texts are batched."""
        logits = np.concatenate(
            [
                self.network.logits(row)
                for row in _compute_pooled_features(texts, self.vectors)
            ]
        )
        return np.where(
            [text.isspace() or not text for text in texts],
            0,
            sigmoid(logits / self.temperature),
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Build word vectors from all documents, and fit on a bounded sample of those with a ``label`` of 0 or 1.

    Label 1 means high quality. If either class is missing, training is skipped and every non-blank text scores about 1.
    """
    return _train(
        build_word_vectors(docs, settings),
        *collect_labelled_sample(docs, labels, settings.sample),
        settings,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Fit a model and keep the rows that score at least ``threshold``, preserving all input columns."""
    scored = fit_quality_model(docs, labels, settings).score(
        docs.select("text", F.struct("*").alias("row"))
    )
    return scored.where(F.col("score") >= threshold).select("row.*")


def build_word_vectors(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> np.ndarray:
    """Return a unit vector per hash bucket that equally weights its index vector and its corpus-wide context vector.

    Each task computes partial sums, which Spark then aggregates. The sums are integers, so the result does not depend
    on aggregation order.
    """
    sum_cols = [f"sum_{dimension}" for dimension in range(settings.dimensions)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = compute_context_sums(
            (texts for batch in batches for texts in iter_text_batches(batch["text"])),
            settings,
        )
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["bucket", *sum_cols]
        )

    limit_arrow_batch_size(docs.sparkSession)
    partials = docs.select("text").mapInArrow(
        sum_partition, ", ".join(f"{name} long" for name in ["bucket", *sum_cols])
    )
    buckets, *totals = (
        column.to_numpy()
        for column in partials.groupBy("bucket").sum(*sum_cols).toArrow().columns
    )
    context_vectors, index_vectors = np.zeros(
        (2, settings.buckets, settings.dimensions), np.float32
    )
    context_vectors[buckets] = np.column_stack(totals)
    for dim_indices, sign in build_index_vector_entries(settings):
        index_vectors[np.arange(settings.buckets), dim_indices] = sign
    return _l2_normalize(_l2_normalize(index_vectors) + _l2_normalize(context_vectors))


def compute_context_sums(
    batches: Iterator[list[bytes]], settings: QualitySettings
) -> np.ndarray:
    """For each bucket, sum the index vectors of its words' neighbours across the given batches of texts."""
    sums = np.zeros(settings.buckets * settings.dimensions, np.int64)
    entries = build_index_vector_entries(settings)
    for texts in batches:
        buckets, offsets = hash_words_to_buckets(texts, settings.buckets)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        for lag in range(1, settings.window + 1):
            same_text = text_ids[lag:] == text_ids[:-lag]
            left = buckets[:-lag][same_text]
            right = buckets[lag:][same_text]
            row_offsets = np.concatenate([left, right]) * settings.dimensions
            neighbours = np.concatenate([right, left])
            for dim_indices, sign in entries:
                np.add.at(sums, row_offsets + dim_indices[neighbours], sign)
    return sums.reshape(settings.buckets, settings.dimensions)


def build_index_vector_entries(
    settings: QualitySettings,
) -> list[tuple[np.ndarray, int]]:
    """Return the nonzero entries of the index vectors as (dimension index per bucket, sign) pairs."""
    dimensions = np.tile(
        np.arange(settings.dimensions, dtype=np.int16), (settings.buckets, 1)
    )
    shuffled = np.random.default_rng(settings.seed).permuted(dimensions, axis=1)
    return [
        (shuffled[:, entry].copy(), (-1) ** entry) for entry in range(settings.nonzeros)
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def hash_words_to_buckets(
    texts: list[bytes], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every word in a batch of texts, and each text's offset into that array."""
    words = TokenizedTexts.split(texts, ALPHANUMERIC_OR_PUNCTUATION)
    return (words.hashes() % np.uint64(n_buckets)).view(np.int64), words.offsets


def _compute_pooled_features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Return per-text features: mean word vector, its norm, neighbour similarity by lag, and 1 / sqrt(word count)."""
    buckets, offsets = hash_words_to_buckets(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    similarity = np.zeros((len(texts), len(_NEIGHBOUR_LAGS)))
    ones = np.ones(_BLOCK_WORDS, np.float32)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for offset in range(start, end, _BLOCK_WORDS):
            block = vectors.take(
                buckets[
                    offset : min(offset + _BLOCK_WORDS + max(_NEIGHBOUR_LAGS), end)
                ],
                axis=0,
            )
            sums[row] += ones[: len(block)] @ block[:_BLOCK_WORDS]
            for column, lag in enumerate(_NEIGHBOUR_LAGS):
                shifted = block[lag : _BLOCK_WORDS + lag]
                similarity[row, column] += np.vdot(block[: len(shifted)], shifted)
    counts = np.maximum(np.diff(offsets), 1)[:, None]
    means = sums / counts
    return 4 * np.hstack(
        [
            means,
            np.linalg.norm(means, axis=1, keepdims=True),
            similarity / counts,
            counts**-0.5,
        ]
    )


def _train(
    vectors: np.ndarray,
    texts: list[bytes],
    labels: np.ndarray,
    settings: QualitySettings,
) -> QualityModel:
    features = np.concatenate(
        [
            _compute_pooled_features(texts[start : start + 128], vectors)
            for start in range(0, len(texts) + 1, 128)
        ]
    )
    if len(np.unique(labels)) < 2:
        return QualityModel(
            vectors,
            _QualityNetwork(
                np.zeros((features.shape[1], 1)), *np.array([[0.0], [0.0], [20.0]])
            ),
            1.0,
        )
    fold_ids = np.arange(len(labels)) % settings.folds
    oof_logits = np.zeros(len(labels))
    for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
        oof_logits[held_out] = _fit_network(
            features[~held_out], labels[~held_out], settings
        ).logits(features[held_out])
    return QualityModel(
        vectors,
        _fit_network(features, labels, settings),
        fit_temperature(oof_logits, labels),
    )


def _fit_network(
    features: np.ndarray, labels: np.ndarray, settings: QualitySettings
) -> _QualityNetwork:
    rng = np.random.default_rng(settings.seed)
    feature_means = features.mean(axis=0)
    units = settings.hidden_units
    params = (
        rng.normal(0, 0.1, (len(feature_means), units)),
        np.zeros(units),
        rng.normal(0, 0.1, units),
        np.zeros(1),
    )
    network = _QualityNetwork(*params)
    optimizer = Adam(params, settings.rate, settings.weight_decay, settings.steps)
    for batch in iter_minibatches(
        len(labels), settings.batch_rows, settings.steps, rng
    ):
        optimizer.step(
            network.gradients(features[batch] - feature_means, labels[batch])
        )
    return replace(
        network, hidden_bias=network.hidden_bias - feature_means @ network.hidden
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature between 1/8 and 8 that minimizes log loss.

    Targets use Laplace smoothing, as in Platt scaling, to avoid overconfidence on a small, perfectly separated sample.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    grid = np.geomspace(1 / 8, 8, 97)
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in grid
    ]
    return float(grid[np.argmin(losses)])
