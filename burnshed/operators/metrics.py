"""Per-group evaluation metrics for predicted probabilities against binary labels.

``cases`` has a ``prob`` column and a ``debris_flow`` label. Rank-based metrics first aggregate to one
row per distinct probability, then use distributed running totals so no group is shuffled to a single task.
Every function requires at least one grouping key; use a constant column to treat all cases as one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.operators.ordering import range_partition, with_running_totals
from burnshed.operators.outcomes import DECISION_THRESHOLD
from burnshed.operators.partitioning import join_lookup
from burnshed.workspace import materialize_with_metrics

CALIBRATION_BINS = 10
CONFUSION_COLUMNS = (
    "true_positive",
    "false_positive",
    "false_negative",
    "true_negative",
)

_HISTOGRAM_BINS = 4096

# Mann-Whitney form of AUC: for each negative, count the higher-scored positives plus half of the tied ones.
_ROC_AUC_SQL = "try_divide(sum(negatives * (hits - positives / 2)), double(sum(positives)) * sum(negatives))"


def count_labels_by_score(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``prob``."""
    return cases.groupBy(*keys, "prob").agg(*_label_count_aggregates())


def compute_probability_metrics(
    cases: DataFrame, keys: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute ROC AUC, Brier score, F1, expected calibration error (ECE) and average precision; null where undefined.

    ECE bins are [low, high) with floating-point edges ``i * (1 / bins)``, so with the default bins a
    probability of 0.3 falls just below the fourth edge. A probability of 1 falls in no bin.
    """
    edges = [index * (1 / bins) for index in range(bins)] + [1.0]
    squared_error = "positives * pow(1 - prob, 2) + negatives * pow(prob, 2)"
    residual = "positives - prob * (positives + negatives)"
    bin_errors = (
        f"abs(sum(if(prob >= {low!r}D AND prob < {high!r}D, {residual}, 0)))"
        for low, high in zip(edges, edges[1:])
    )
    return (
        _with_cumulative_counts(_partition_score_counts(cases, keys), keys)
        .groupBy(*keys)
        .agg(
            *_sample_count_aggregates(),
            F.expr(f"{_ROC_AUC_SQL} AS auc_roc"),
            F.expr(f"sum({squared_error}) / sum(positives + negatives) AS brier_score"),
            _confusion_struct(DECISION_THRESHOLD)["f1"].alias("f1"),
            F.expr(f"({' + '.join(bin_errors)}) / sum(positives + negatives) AS ece"),
            F.expr(
                "try_divide(sum(positives * (hits / (hits + false_alarms))), sum(positives)) AS average_precision"
            ),
        )
    )


def compute_confusion_counts(
    cases: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = (DECISION_THRESHOLD,),
) -> DataFrame:
    """Compute the confusion matrix and F1 per group and threshold in one pass. ``prob >= threshold`` is positive."""
    label_counts = cases.withColumns(
        {"positives": F.col("debris_flow"), "negatives": 1 - F.col("debris_flow")}
    )
    per_group = label_counts.groupBy(*keys).agg(
        F.array(*map(_confusion_struct, thresholds)).alias("counts")
    )
    return per_group.select(*keys, F.inline("counts"))


def roc_curve(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``fpr`` and ``tpr`` at every distinct probability. Point 0 is the origin."""
    rates = {
        "fpr": ("try_divide(false_alarms, all_negatives)", 0),
        "tpr": ("try_divide(hits, all_positives)", 0),
    }
    return _build_curve(cases, keys, rates)


def pr_curve(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision and recall at every distinct probability. Point 0 has precision 1 and recall 0."""
    rates = {
        "precision_value": ("hits / (hits + false_alarms)", 1),
        "recall_value": ("try_divide(hits, all_positives)", 0),
    }
    return _build_curve(cases, keys, rates)


def calibration_curve(
    cases: DataFrame, keys: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Return the mean probability and positive rate per non-empty bin. Bins are (low, high]; the first includes 0."""
    bin_idx = sum(
        ((F.col("prob") > edge / bins).cast("int") for edge in range(1, bins)), F.lit(0)
    )
    return cases.groupBy(*keys, bin_idx.alias("bin_idx")).agg(
        F.count("*").alias("case_count"),
        F.avg("prob").alias("mean_prob"),
        F.avg("debris_flow").alias("positive_share"),
    )


def estimate_roc_auc(
    cases: DataFrame, keys: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate ROC AUC to within ``tolerance``, using a bounded-size histogram instead of a sort.

    Only pairs in the same bin can be misranked, which bounds the error. Groups whose probabilities
    are so tightly clustered that the bound exceeds the tolerance fall back to the exact AUC.
    """
    keys = list(keys)
    histogram = cases.groupBy(
        *keys, F.floor(F.col("prob") * _HISTOGRAM_BINS).alias("bin")
    ).agg(*_label_count_aggregates(), F.expr("min(prob) < max(prob) AS is_mixed"))
    ambiguous_pairs = "sum(if(is_mixed, double(positives) * negatives, 0))"
    estimates, observed_metrics = materialize_with_metrics(
        histogram.selectExpr(
            "*",
            f"sum(positives) OVER (PARTITION BY {', '.join(keys)} ORDER BY bin DESC) AS hits",
        )
        .groupBy(*keys)
        .agg(
            *_sample_count_aggregates(),
            F.expr(f"{_ROC_AUC_SQL} AS auc_roc"),
            F.expr(
                f"{ambiguous_pairs} / 2 > {tolerance!r}D * sum(positives) * sum(negatives) AS is_crowded"
            ),
        ),
        crowded=F.count_if("is_crowded"),
    )
    within_tolerance = estimates.where("NOT is_crowded").drop("is_crowded")
    if not observed_metrics["crowded"]:
        return within_tolerance
    fallback_cases = join_lookup(
        cases,
        estimates.where("is_crowded").select(*keys),
        keys,
        spread_by=cases.columns,
    )
    return within_tolerance.unionByName(
        compute_probability_metrics(fallback_cases, keys).select(
            within_tolerance.columns
        )
    )


def _label_count_aggregates() -> list[Column]:
    return [
        F.expr("sum(debris_flow) AS positives"),
        F.expr("sum(1 - debris_flow) AS negatives"),
    ]


def _sample_count_aggregates() -> list[Column]:
    return [
        F.expr("sum(positives + negatives) AS n_samples"),
        F.expr("sum(positives) AS n_positive"),
    ]


def _confusion_struct(threshold: float) -> Column:
    tp, fp, fn, tn = (
        f"sum(if(prob {op} {float(threshold)!r}D, {label}, 0))"
        for op in (">=", "<")
        for label in ("positives", "negatives")
    )
    counts = ", ".join(
        f"{count} AS {name}" for count, name in zip((tp, fp, fn, tn), CONFUSION_COLUMNS)
    )
    f1 = f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0)"
    return F.expr(f"struct({float(threshold)!r}D AS threshold, {counts}, {f1} AS f1)")


def _partition_score_counts(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    return range_partition(count_labels_by_score(cases, keys), keys, [F.desc("prob")])


def _with_cumulative_counts(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative true positives (``hits``), false positives (``false_alarms``) and ``point_idx`` per threshold."""
    terms = {
        "hits": F.col("positives"),
        "false_alarms": F.col("negatives"),
        "point_idx": F.lit(1),
    }
    return with_running_totals(score_counts, keys, [F.desc("prob")], **terms)


def _build_curve(
    cases: DataFrame, keys: Sequence[str], rates: dict[str, tuple[str, int]]
) -> DataFrame:
    """Build curve points from ``rates``, which maps each output column to its SQL expression and value at point 0."""
    score_counts = _partition_score_counts(cases, keys)
    totals = score_counts.groupBy(*keys).agg(
        F.expr("sum(positives) AS all_positives"),
        F.expr("sum(negatives) AS all_negatives"),
    )
    points = join_lookup(
        _with_cumulative_counts(score_counts, keys), totals, keys, spread_by=["prob"]
    ).selectExpr(
        *keys,
        "point_idx",
        "prob AS threshold",
        *(f"{expr} AS {name}" for name, (expr, _) in rates.items()),
    )
    start_points = totals.selectExpr(
        *keys,
        "0L AS point_idx",
        *(f"{start}D AS {name}" for name, (_, start) in rates.items()),
    )
    return points.unionByName(start_points, allowMissingColumns=True)
