"""A convolutional toxicity classifier with per-language calibrated rejection thresholds.

A word's embedding is the sum of three rows of a hashed embedding table: two for the word, so that a single hash
collision does not make two words identical, and one for its stem. Filters of several widths are convolved over the
embeddings, k-max pooling keeps each filter's top activations across the whole text, and a logistic output layer
combines them (Kim 2014). As a result, a toxic phrase carries the same weight regardless of document length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.llm.learning import (
    Adam,
    SampleLimits,
    clean_labels,
    collect_labelled_sample,
    iter_minibatches,
    sigmoid,
)
from burnshed.llm.texts import filter_by_row_key, row_key, with_text_columns
from burnshed.llm.words import ALPHANUMERIC, TokenizedTexts, splitmix64
from burnshed.operators.partitioning import join_lookup
from burnshed.workspace import materialize

_BLOCK_WORDS = 4_096
_THRESHOLD_STEPS = 20
_PADDING_INDEX = 0

# Frequency of a toxicity marker in non-toxic texts, relative to a neutral word.
_MARKER_LEAK = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture and training hyperparameters.

    The network has ``filters`` filters for each of the ``widths``. ``peaks`` is the k in k-max pooling; a value above
    one distinguishes a single ambiguous word from repeated abuse. ``marker_odds`` is the prior odds that a word is a
    toxicity marker. Thresholds are calibrated by cross-validation with ``folds`` folds. A threshold deviates from the
    default only if that saves ``threshold_inertia`` errors per unit of distance, which regularizes rare languages.
    """

    buckets: int = 1 << 20
    dimensions: int = 4
    stem_bytes: int = 5
    widths: tuple[int, ...] = (1, 3, 5)
    filters: int = 8
    peaks: int = 2
    sample: SampleLimits = SampleLimits()
    marker_odds: float = 0.001
    epochs: int = 2
    least_steps: int = 150
    batch_rows: int = 32
    rate: float = 0.03
    embedding_rate: float = 0.3
    word_dropout: float = 0.2
    folds: int = 3
    threshold_inertia: float = 20.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. Narrower filters are right-padded with zeros to the maximum filter width."""

    settings: ToxicitySettings
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic. Null text is scored as an empty string."""
        return with_text_columns(
            docs, lambda texts: {"score": self.probabilities(texts)}, "score double"
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the toxicity probability of each text in a batch."""
        pooled = np.array(
            [
                self.peaks(indices)[0]
                for indices in compute_embedding_indices(texts, self.settings)
            ],
            np.float64,
        )
        return sigmoid(
            (np.maximum(pooled + self.kernel_biases, 0) * self.weights).sum(axis=(1, 2))
            + self.bias
        )

    def peaks(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's top-k activations and their positions by (rank, filter). Long texts are run in blocks."""
        num_filters, width, dimensions = self.kernels.shape
        filter_ids = np.arange(num_filters)
        peaks = []
        positions = []
        for start in range(0, indices.shape[1] - width + 1, _BLOCK_WORDS):
            vectors = self.embeddings.take(
                indices[:, start : start + _BLOCK_WORDS + width - 1], axis=0
            ).sum(axis=0)
            shape = (len(vectors) - width + 1, width * dimensions)
            windows = np.ndarray(
                shape, np.float32, vectors, strides=vectors.strides
            ).copy()
            activations = self.kernels.reshape(num_filters, -1) @ windows.T
            for _ in self.weights:
                max_positions = activations.argmax(axis=1)
                peaks.append(activations[filter_ids, max_positions])
                positions.append(start + max_positions)
                activations[filter_ids, max_positions] = -np.inf
        top_k = np.argsort(np.negative(peaks), axis=0, kind="stable")[
            : len(self.weights)
        ]
        return (
            np.array(peaks)[top_k, filter_ids],
            np.array(positions)[top_k, filter_ids],
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to ``windows``, kernels, kernel biases, weights and bias.

        ``windows`` holds the embeddings at the pooled positions, with axes (text, rank, filter, word, dimension).
        """
        features = np.maximum(
            np.einsum("trfwd,fwd->trf", windows, self.kernels) + self.kernel_biases, 0
        )
        logit_grads = (
            sigmoid(np.tensordot(features, self.weights) + self.bias) - labels
        ) / len(labels)
        conv_grads = logit_grads[:, None, None] * self.weights * (features > 0)
        filter_grads = np.einsum("trf,trfwd->fwd", conv_grads, windows), conv_grads.sum(
            axis=(0, 1)
        )
        output_grads = np.tensordot(logit_grads, features, 1), logit_grads.sum(
            keepdims=True
        )
        return [
            conv_grads[..., None, None] * self.kernels,
            *filter_grads,
            *output_grads,
        ]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose ``label`` in ``labels`` is 0 or 1 (toxic).

    If the sample does not contain both classes, training is skipped and every text scores approximately 0.
    """
    return _train(*collect_labelled_sample(docs, labels, settings.sample), settings)


def screen_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.5,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Fit a model, score every document, and reject those at or above the threshold for their ``lang``.

    Returns ``doc_id``, ``row_key``, ``lang``, ``score``, ``threshold`` and ``rejected`` for every input row, including
    duplicates. Scores depend only on the text. Thresholds are tuned on all labelled documents, each scored by a model
    that was not trained on its text. The default threshold applies if the language is null or has no labels, or if
    there is no ``lang`` column. Null ids are unlabelled. Empty input yields no rows, and other columns are ignored.
    """
    texts, sample_labels = collect_labelled_sample(docs, labels, settings.sample)
    digests = pa.array(
        [hashlib.sha256(text).hexdigest() for text in texts], pa.string()
    )
    oof_scores = pa.table(
        {
            "digest": digests,
            "unseen": compute_out_of_fold_scores(texts, sample_labels, settings),
        }
    )
    lang = (
        "lang" if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    )
    scored_df = _train(texts, sample_labels, settings).score(
        docs.select("doc_id", lang, "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    scored_df = materialize(
        scored_df.select("doc_id", row_key().alias("row_key"), "lang", "score", digest)
    )
    # The sample limits also bound the size of this broadcast.
    held_out_df = scored_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(oof_scores)), "digest", "left"
    )
    held_out_df = held_out_df.withColumn("score", F.coalesce("unseen", "score"))
    scored_df = scored_df.drop("digest")
    thresholds_df = materialize(
        tune_language_thresholds(
            held_out_df, labels, default_threshold, settings.threshold_inertia
        )
    )
    joined_df = join_lookup(
        scored_df, thresholds_df, ["lang"], ["row_key"], "left"
    ).fillna({"threshold": default_threshold})
    return joined_df.select(
        *scored_df.columns,
        "threshold",
        (F.col("score") >= F.col("threshold")).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Drop the rows that :func:`screen_toxicity` rejects, preserving all input columns."""
    rejected_df = screen_toxicity(docs, labels, settings=settings).where("rejected")
    return filter_by_row_key(
        docs, materialize(rejected_df.select("doc_id", "row_key")), "anti"
    )


def tune_language_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    default_threshold: float,
    inertia: float = 0.0,
) -> DataFrame:
    """For each ``lang``, select the ``threshold`` that minimizes misclassifications on all its labelled documents.

    Runs a grid search in steps of 0.05, penalizing each candidate by ``inertia`` errors per unit of distance from
    ``default_threshold``. Ties go to the candidate closest to the default, then to the lower one.
    """
    score = F.col("score")
    is_toxic = F.col("label") == 1
    candidates = []
    for threshold in (
        default_threshold,
        *(step / _THRESHOLD_STEPS for step in range(1, _THRESHOLD_STEPS)),
    ):
        distance = round(abs(threshold - default_threshold), 9)
        cost = F.count_if((score >= threshold) != is_toxic) + round(
            inertia * distance, 9
        )
        candidates.append(
            F.struct(cost, F.lit(distance), F.lit(threshold).alias("threshold"))
        )
    labelled_df = (
        scored_df.select("doc_id", "lang", "score")
        .dropna()
        .join(clean_labels(labels), "doc_id")
    )
    return labelled_df.groupBy("lang").agg(
        F.least(*candidates)["threshold"].alias("threshold")
    )


def compute_out_of_fold_scores(
    texts: list[bytes], labels: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Score each text with a model trained on the other folds of the sample."""
    fold_ids = np.arange(len(texts)) % settings.folds
    scores = np.zeros(len(texts))
    for holdout_mask in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        model = _train(
            list(compress(texts, ~holdout_mask)), labels[~holdout_mask], settings
        )
        batches = batched(compress(texts, holdout_mask), settings.batch_rows)
        scores[holdout_mask] = np.concatenate(
            [model.probabilities(batch) for batch in batches]
        )
    return scores


def compute_embedding_indices(
    texts: Sequence[bytes], settings: ToxicitySettings
) -> list[np.ndarray]:
    """Return three embedding indices per word for each text, padded on both sides by the maximum filter width."""
    words = TokenizedTexts.split(texts, ALPHANUMERIC, lower=True)
    word_hashes = splitmix64(words.hashes())
    hashes = np.stack(
        [word_hashes, word_hashes >> np.uint64(32), words.hashes(settings.stem_bytes)]
    ).astype(np.uint32)
    indices = (hashes % np.uint32(settings.buckets - 1) + np.uint32(1)).view(np.int32)
    padding = np.full((len(indices), max(settings.widths)), _PADDING_INDEX, np.int32)
    return [
        np.concatenate([padding, indices[:, start:end], padding], axis=1)
        for start, end in pairwise(words.offsets)
    ]


def _train(
    texts: list[bytes], labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    rng = np.random.default_rng(settings.seed)
    model = _init_model(settings, rng)
    if len(np.unique(labels)) < 2:
        model.weights[:], model.bias[:] = 0, -20
        return model
    examples = (
        indices
        for chunk in batched(texts, settings.batch_rows)
        for indices in compute_embedding_indices(chunk, settings)
    )
    counts = np.zeros((2, settings.buckets), np.float32)
    for indices, label in zip(examples, labels.astype(int)):
        counts[label, indices] += 1

    # With random initialization, max pooling overfits to incidental words in each toxic text. The first embedding
    # dimension is therefore estimated from counts rather than learned. Training uses leave-one-out (LOO) counts.
    loo_models = [replace(model, embeddings=model.embeddings.copy()), model]
    for loo_model, one_hot in zip(loo_models, np.eye(2, dtype=np.float32)):
        loo_model.embeddings[:, 0] = _estimate_marker_probability(
            np.maximum(counts - one_hot[:, None], 0), labels.mean(), settings
        )
    num_steps = max(
        settings.least_steps, settings.epochs * len(texts) // settings.batch_rows
    )
    optimizer = Adam(
        [model.kernels, model.kernel_biases, model.weights, model.bias],
        settings.rate,
        0.01,
        num_steps,
    )
    kernel_mask = model.kernels != 0
    for batch in iter_minibatches(len(texts), settings.batch_rows, num_steps, rng):
        examples = compute_embedding_indices([texts[i] for i in batch], settings)
        peaks = [
            _find_peak_windows(loo_models[int(label)], indices, rng)
            for indices, label in zip(examples, labels[batch])
        ]
        indices, windows = map(np.stack, zip(*peaks))
        window_grads, kernel_grads, *other_grads = model.gradients(
            windows, labels[batch]
        )
        embedding_update = settings.embedding_rate * window_grads[:, None, ..., 1:]
        np.subtract.at(
            model.embeddings[:, 1:],
            indices,
            embedding_update * (indices != _PADDING_INDEX)[..., None],
        )
        loo_models[0].embeddings[indices, 1:] = model.embeddings[indices, 1:]
        optimizer.step([kernel_grads * kernel_mask, *other_grads])
    model.embeddings[:, 0] = _estimate_marker_probability(
        counts, labels.mean(), settings
    )
    return model


def _find_peak_windows(
    model: ToxicityModel, indices: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Apply word dropout and return the indices and embeddings of the pooled windows, which alone receive gradients."""
    indices = np.where(
        rng.random(indices.shape[1]) < model.settings.word_dropout,
        _PADDING_INDEX,
        indices,
    )
    window_indices = indices[
        :, model.peaks(indices)[1][..., None] + np.arange(model.kernels.shape[1])
    ]
    return window_indices, model.embeddings[window_indices].sum(axis=0)


def _estimate_marker_probability(
    counts: np.ndarray, toxic_rate: float, settings: ToxicitySettings
) -> np.ndarray:
    """Estimate the posterior probability that each hash bucket is a toxicity marker from per-class document counts."""
    marker_toxic_rate = 1 - (1 - toxic_rate) * _MARKER_LEAK
    log_likelihood_ratio = counts[0] * math.log(_MARKER_LEAK) + counts[1] * math.log(
        marker_toxic_rate / toxic_rate
    )
    posterior = sigmoid(log_likelihood_ratio + math.log(settings.marker_odds))
    posterior[_PADDING_INDEX] = 0
    return posterior


def _init_model(settings: ToxicitySettings, rng: np.random.Generator) -> ToxicityModel:
    """Initialize a model with zero embeddings and filters weighted toward the first embedding dimension."""
    widths = np.repeat(settings.widths, settings.filters)
    kernels = rng.normal(0, 0.1, (len(widths), widths.max(), settings.dimensions))
    kernels[:, :, 0] += 1
    kernels[np.arange(widths.max()) >= widths[:, None]] = 0
    weights = np.full((settings.peaks, len(widths)), 0.1 / settings.peaks)
    params = kernels, -rng.uniform(0, 1.5, len(widths)), weights, np.array([-2.0])
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    return ToxicityModel(
        settings, embeddings, *(param.astype(np.float32) for param in params)
    )
