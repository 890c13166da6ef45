"""Shared training utilities for the text classifiers: bounded sampling of labelled texts, and the optimizer."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.operators.sampling import sample_by_hash
from burnshed.workspace import materialize_with_metrics, temporary_stages

logger = logging.getLogger(__name__)

# A text is oversized if it exceeds both the median size times this factor and the byte budget divided by this factor.
_OVERSIZED_TEXT_FACTOR = 100


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the row count and total text size of a classifier's training sample."""

    rows: int = 12_000
    text_bytes: int = 48 << 20


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring nulls and values other than 0 and 1. Conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    return valid_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], np.ndarray]:
    """Collect untruncated texts and their labels, sampled and ordered by a hash of the text.

    Texts are deduplicated and take the majority label, or 1 on a tie. Null is treated as empty text. Texts that exceed
    the remaining byte budget are skipped, and oversized texts are considered last so that they cannot displace others.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed_docs = docs.select(
        "doc_id", F.xxhash64(text).alias("key"), text.alias("text")
    )
    doc_sizes = keyed_docs.select(
        "doc_id", "key", F.octet_length("text").alias("bytes")
    )
    labelled = doc_sizes.where(F.col("bytes") <= limits.text_bytes).join(
        clean_labels(labels), "doc_id"
    )
    deduplicated = labelled.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("bytes").alias("bytes"),
        F.round(F.avg("label")).alias("label"),
    )
    with temporary_stages(spark):
        deduplicated, metrics = materialize_with_metrics(
            deduplicated, texts=F.count("*")
        )
        selected = sample_by_hash(
            deduplicated, "key", limits.rows, metrics["texts"]
        ).toArrow()
    selected = selected.filter(
        _select_within_budget(selected["bytes"].to_numpy(), limits.text_bytes)
    )
    logger.info(
        "Fitting on %d of %d distinct labelled texts.", len(selected), metrics["texts"]
    )
    if len(selected["label"].unique()) < 2:
        logger.warning(
            "The %d labelled texts lack one of the two labels, so there is nothing to learn.",
            len(selected),
        )
    selected_keys = F.broadcast(spark.createDataFrame(selected.drop_columns("bytes")))
    sample = (
        keyed_docs.join(selected_keys, ["doc_id", "key"])
        .dropDuplicates(["key"])
        .toArrow()
    )
    texts = sample["text"].cast(pa.binary()).to_pylist()
    order = np.argsort(sample["key"].to_numpy())
    return [texts[index] for index in order], sample["label"].to_numpy()[order].astype(
        np.float32
    )


def _select_within_budget(sizes: np.ndarray, budget: int) -> np.ndarray:
    is_selected = np.zeros(len(sizes), bool)
    if len(sizes):
        is_oversized = (sizes > _OVERSIZED_TEXT_FACTOR * np.median(sizes)) & (
            sizes > budget / _OVERSIZED_TEXT_FACTOR
        )
        for index in np.argsort(is_oversized, kind="stable"):
            is_selected[index] = max(sizes[index], 1) <= budget
            budget -= int(sizes[index] * is_selected[index])
    return is_selected


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def iter_minibatches(
    num_rows: int, size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Iterate over the row indices of ``steps`` minibatches, reshuffling the rows for each epoch."""
    epochs = -(-steps * size // num_rows)
    return iter(
        np.concatenate([rng.permutation(num_rows) for _ in range(epochs)])[
            : steps * size
        ].reshape(steps, size)
    )


class Adam:
    """Adam with decoupled weight decay (AdamW). The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        weight_decay: float,
        steps: int,
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = steps
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step, updating the parameters in place."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**self._done)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._done)) + 1e-8)
            )
            param -= learning_rate * (update + self._decay * param)
