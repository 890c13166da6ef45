"""Calibration curves that map scores between 0 and 1 to calibrated probabilities, fitted for many groups at once.

Both methods take the output of :func:`burnshed.operators.metrics.count_labels_by_score` and return one
``curve`` per group for use with :func:`apply_calibration`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.operators.arrays import Arrays, map_groups, flat_map_rows
from burnshed.operators.ordering import range_partition
from burnshed.operators.partitioning import join_lookup
from burnshed.workspace import materialize, materialize_with_metrics

METHODS = ("sigmoid", "isotonic")

# Number of histogram bins for the initial sigmoid fit, which is exact if no bin holds more than one distinct score.
SCORE_STEPS = 1 << 16

_MAX_NEWTON_STEPS = 200
# Newton's method converges quadratically, so it can stop after a step that changes no logit by more than this.
_CONVERGENCE_TOLERANCE = 1e-5
_FIT_COLUMNS = "slope double, intercept double, centre double, reach double, if_positive double, if_negative double, done boolean"
_BLOCK_COLUMNS = "low double, high double, positives bigint, cases bigint"


def fit_curves(counts: DataFrame, keys: Sequence[str], method: str) -> DataFrame:
    """Fit one calibration ``curve`` per group using the given method."""
    if method not in METHODS:
        raise ValueError(f"Calibration must be one of {METHODS}; got {method!r}.")
    return (
        fit_sigmoid(counts, keys) if method == "sigmoid" else fit_isotonic(counts, keys)
    )


def apply_calibration(method: str, score: Column, curve: Column) -> Column:
    """Evaluate a fitted curve at ``score``. Isotonic curves are linear between their knots and constant beyond them."""
    if method == "sigmoid":
        return 1 / (1 + F.exp(-_logit(score, curve)))
    scores, values = curve["scores"], curve["values"]
    last_index = F.size(scores) - 1
    strides = F.transform(
        F.sequence(F.floor(F.log2(last_index + 1)), F.lit(0), F.lit(-1)),
        lambda bit: F.pow(2, bit).cast("int"),
    )

    def evaluate_curve(x: Column) -> Column:
        def binary_search_step(lower: Column, stride: Column) -> Column:
            return F.when(F.get(scores, lower + stride) <= x, lower + stride).otherwise(
                lower
            )

        def interpolate(lower: Column) -> Column:
            upper = F.least(lower + 1, last_index)
            fraction = F.greatest(
                F.try_divide(x - scores[lower], scores[upper] - scores[lower]),
                F.lit(0.0),
            )
            return values[lower] + (values[upper] - values[lower]) * fraction

        return F.aggregate(strides, F.lit(0), binary_search_step, interpolate)

    return F.transform(F.array(score), evaluate_curve)[0]


def fit_sigmoid(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit Platt (1999) scaling per group by minimizing cross-entropy against labels with add-one smoothing.

    Each group is first fitted to a bounded-size histogram within one task. If binning lost precision, Newton
    steps over all distinct scores refine the fit; one is usually enough. Raises if they do not converge.
    """
    histograms = (
        counts.groupBy(*keys, F.floor(F.col("prob") * SCORE_STEPS))
        .agg(
            F.min("prob").alias("low"),
            F.max("prob").alias("high"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(low, high, positives, negatives))) AS bins"
            )
        )
    )
    fits = flat_map_rows(histograms, _fit_histogram, keys, _FIT_COLUMNS).selectExpr(
        "*", "double('inf') AS loss", "0D AS slope_step", "0D AS intercept_step"
    )
    for _ in range(_MAX_NEWTON_STEPS):
        fits, metrics = materialize_with_metrics(
            fits, pending=F.count_if(~F.col("done"))
        )
        if not metrics["pending"]:
            return fits.select(
                *keys, F.struct("slope", "intercept", "centre").alias("curve")
            )
        fits = fits.where("done").unionByName(
            _newton_step(counts, fits.where("NOT done"), keys)
        )
    raise RuntimeError(f"The sigmoid did not converge for {metrics['pending']} groups.")


def fit_isotonic(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an exact least-squares isotonic regression per group and return its knots.

    Adjacent scores that are pooled within a range partition are also pooled in the global solution. Partitions
    are therefore pooled in parallel, and only the few resulting blocks are shuffled for the final merge.
    """
    partitioned = range_partition(counts, keys, ["prob"]).selectExpr(
        *keys,
        "slice_id",
        "prob AS low",
        "prob AS high",
        "positives",
        "positives + negatives AS cases",
    )
    blocks = map_groups(
        partitioned, pool_violators, [*keys, "slice_id"], _BLOCK_COLUMNS
    ).drop("slice_id")
    knots = map_groups(
        blocks,
        lambda group: {
            name: [values] for name, values in compute_isotonic_knots(group).items()
        },
        keys,
        "scores array<double>, values array<double>",
    )
    return materialize(knots.select(*keys, F.struct("scores", "values").alias("curve")))


def calibrate_arrays(
    method: str, scores: np.ndarray, labels: np.ndarray, test_scores: np.ndarray
) -> np.ndarray:
    """Fit a calibration curve to labelled scores within a single task and evaluate it at ``test_scores``."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    positives = np.bincount(inverse, labels)
    if method == "sigmoid":
        slope, intercept = solve_sigmoid(
            unique_scores - unique_scores.mean(), positives, counts - positives
        )
        return sigmoid(slope * (test_scores - unique_scores.mean()) + intercept)
    knots = compute_isotonic_knots(
        {
            "low": unique_scores,
            "high": unique_scores,
            "positives": positives,
            "cases": counts,
        }
    )
    return np.interp(test_scores, knots["scores"], knots["values"])


def compute_platt_targets(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed targets for positive and negative samples, given counts along the last axis."""
    total_positives = positives.sum(-1, keepdims=True)
    total_negatives = negatives.sum(-1, keepdims=True)
    return (total_positives + 1) / (total_positives + 2), 1 / (total_negatives + 2)


def solve_sigmoid(
    centred_scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the logit's slope and intercept. Samples lie along the last axis; other axes are batch dimensions."""
    positive_target, negative_target = compute_platt_targets(positives, negatives)
    counts = positives + negatives
    targets = positives * positive_target + negatives * negative_target

    def sum_samples(terms: np.ndarray) -> np.ndarray:
        return terms.sum(-1, keepdims=True)

    def compute_loss(logit: np.ndarray) -> np.ndarray:
        return sum_samples(counts * np.logaddexp(0, logit) - targets * logit)

    slope = np.zeros_like(sum_samples(centred_scores * counts))
    intercept = slope + np.log(sum_samples(targets) / sum_samples(counts - targets))
    for _ in range(_MAX_NEWTON_STEPS):
        logit = slope * centred_scores + intercept
        fitted = sigmoid(logit)
        residual = targets - counts * fitted
        weight = counts * fitted * (1 - fitted)
        mean = sum_samples(weight * centred_scores) / sum_samples(weight)
        sum_squares = sum_samples(weight * (centred_scores - mean) ** 2)
        slope_step = sum_samples(residual * (centred_scores - mean)) / np.where(
            sum_squares > 0, sum_squares, np.inf
        )
        intercept_step = sum_samples(residual) / sum_samples(weight) - slope_step * mean
        logit_step = slope_step * centred_scores + intercept_step
        step_size = np.ones_like(slope)
        max_loss = compute_loss(logit) * (1 + 1e-12)
        while (
            overshot := compute_loss(logit + step_size * logit_step) > max_loss
        ).any():
            step_size[overshot] /= 2
        slope = slope + step_size * slope_step
        intercept = intercept + step_size * intercept_step
        if np.abs(logit_step).max() < _CONVERGENCE_TOLERANCE:
            return slope, intercept
    raise RuntimeError("The sigmoid did not converge.")


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)


def pool_violators(blocks: Arrays) -> Arrays:
    """Pool adjacent violators (PAVA): merge score blocks until their positive rates are strictly increasing."""
    order = np.argsort(blocks["low"])
    low, high, positives, counts = (
        blocks[name][order] for name in ("low", "high", "positives", "cases")
    )
    while not (is_increasing := np.diff(positives / counts, prepend=-1) > 0).all():
        starts = np.flatnonzero(is_increasing)
        low = low[starts]
        high = np.maximum.reduceat(high, starts)
        positives = np.add.reduceat(positives, starts)
        counts = np.add.reduceat(counts, starts)
    return {"low": low, "high": high, "positives": positives, "cases": counts}


def compute_isotonic_knots(blocks: Arrays) -> Arrays:
    """Return the ``scores`` and ``values`` at both ends of each constant segment of the isotonic curve."""
    pooled = pool_violators(blocks)
    return {
        "scores": np.column_stack([pooled["low"], pooled["high"]]).ravel(),
        "values": np.repeat(pooled["positives"] / pooled["cases"], 2),
    }


def _logit(score: Column, curve: Column) -> Column:
    return curve["slope"] * (score - curve["centre"]) + curve["intercept"]


def _fit_histogram(row: Arrays) -> Arrays:
    low, high, positives, negatives = (
        row["bins"][name] for name in ("low", "high", "positives", "negatives")
    )
    centre = (low[:1] + high[-1:]) / 2
    slope, intercept = solve_sigmoid((low + high) / 2 - centre, positives, negatives)
    positive_target, negative_target = compute_platt_targets(positives, negatives)
    return {
        "slope": slope,
        "intercept": intercept,
        "centre": centre,
        "reach": high[-1:] - centre,
        "if_positive": positive_target,
        "if_negative": negative_target,
        "done": [np.array_equal(low, high)],
    }


def _newton_step(counts: DataFrame, fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Take a Newton step in one pass over the scores, or backtrack by half the previous step if it increased the loss."""
    terms = (
        join_lookup(counts, fits, keys, spread_by=["prob"])
        .selectExpr(
            "*",
            "prob - centre AS x",
            "slope * (prob - centre) + intercept AS logit",
            "positives + negatives AS cases",
            "positives * if_positive + negatives * if_negative AS targets",
        )
        .selectExpr(
            "*",
            "targets - cases / (1 + exp(-logit)) AS residual",
            "cases / (2 + 2 * cosh(logit)) AS weight",
        )
    )
    aggregates = terms.groupBy(*fits.columns).agg(
        F.expr(
            "sum(cases * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - targets * logit) AS new_loss"
        ),
        F.expr("sum(residual) / sum(weight) AS shift"),
        F.expr("sum(weight * x) / sum(weight) AS mean_x"),
        F.expr(
            """coalesce(try_divide(sum(weight) * sum(residual * x) - sum(weight * x) * sum(residual),
                                   sum(weight) * sum(weight * x * x) - pow(sum(weight * x), 2)), 0) AS turn"""
        ),
    )
    return (
        aggregates.selectExpr(
            "*",
            "new_loss > loss * (1 + 1e-12) AS overshot",
            "shift - turn * mean_x AS lift",
        )
        .withColumns(
            {
                "slope": F.expr("slope + if(overshot, -slope_step / 2, turn)"),
                "intercept": F.expr(
                    "intercept + if(overshot, -intercept_step / 2, lift)"
                ),
                "slope_step": F.expr("if(overshot, slope_step / 2, turn)"),
                "intercept_step": F.expr("if(overshot, intercept_step / 2, lift)"),
                "loss": F.expr("least(loss, new_loss)"),
                "done": F.expr(
                    f"NOT overshot AND abs(turn) * reach + abs(lift) < {_CONVERGENCE_TOLERANCE}"
                ),
            }
        )
        .select(fits.columns)
    )
