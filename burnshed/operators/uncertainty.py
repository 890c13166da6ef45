"""Confidence intervals for ROC AUC on clustered observations, such as basins grouped by fire."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.operators.metrics import count_labels_by_score
from burnshed.operators.ordering import range_partition, with_running_totals
from burnshed.operators.partitioning import join_lookup
from burnshed.workspace import materialize

CONFIDENCE_LEVEL = 0.95


def compute_roc_auc_intervals(
    predictions: DataFrame,
    keys: Sequence[str],
    cluster_col: str,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute ``n_clusters``, ``auc_roc``, its standard error ``auc_error``, ``auc_low`` and ``auc_high`` per group.

    Rows that share a ``cluster_col`` value may be correlated, so the standard error is estimated from between-cluster
    variance (Obuchowski 1997). With one row per cluster, this reduces to DeLong et al. (1988). The interval uses the
    normal approximation and is clipped to [0, 1].

    Keys must not be null; rows with a null cluster are treated as one cluster. The standard error and interval are null
    unless each label occurs in at least two clusters. No pairwise join is needed, and no group, cluster or probability
    value is collected into a single task.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1; got {confidence}.")
    cluster_counts = materialize(
        _count_concordant_pairs(predictions, keys, cluster_col)
    )
    totals = cluster_counts.groupBy(*keys).agg(
        F.expr("nullif(double(sum(positives)), 0) AS all_positives"),
        F.expr("nullif(double(sum(negatives)), 0) AS all_negatives"),
        F.expr("try_divide(sum(won), double(sum(positives)) * sum(negatives)) AS area"),
    )
    residuals = join_lookup(
        cluster_counts, materialize(totals), keys, spread_by=[cluster_col]
    ).selectExpr(
        "*",
        "(won / all_negatives - positives * area) / all_positives AS by_positives",
        "(negatives * (1 - area) - lost / all_positives) / all_negatives AS by_negatives",
    )
    variance = " + ".join(
        f"sum({term}) * try_divide(count_if({condition}), count_if({condition}) - 1)"
        for term, condition in (
            ("by_positives * by_positives", "positives > 0"),
            ("by_negatives * by_negatives", "negatives > 0"),
            ("2 * by_positives * by_negatives", "true"),
        )
    )
    margin = f"{NormalDist().inv_cdf((1 + confidence) / 2)!r}D * auc_error"
    agg_exprs = (
        "count(*) AS n_clusters",
        "max(area) AS auc_roc",
        f"sqrt(abs({variance})) AS auc_error",
    )
    return (
        residuals.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"if(auc_roc - {margin} < 0, 0, auc_roc - {margin}) AS auc_low",
            f"if(auc_roc + {margin} > 1, 1, auc_roc + {margin}) AS auc_high",
        )
    )


def _count_concordant_pairs(
    predictions: DataFrame, keys: Sequence[str], cluster_col: str
) -> DataFrame:
    """Count each cluster's labels, and its concordant and discordant pairs against the whole group. Ties count as 0.5.

    ``won`` counts pairs in which one of the cluster's positives scores above a negative, and ``lost`` counts pairs in
    which one of its negatives scores above a positive.
    """
    partitioned = range_partition(
        count_labels_by_score(predictions, keys), keys, ["prob"]
    )
    running_totals = {
        f"{label}_so_far": F.col(label) for label in ("positives", "negatives")
    }
    counts_below = with_running_totals(
        partitioned, keys, ["prob"], **running_totals
    ).selectExpr(
        *keys,
        "prob",
        *(
            f"{label}_so_far - {label} / 2 AS {label}_below"
            for label in ("positives", "negatives")
        ),
    )
    ranked = join_lookup(
        count_labels_by_score(predictions, [*keys, cluster_col]),
        materialize(counts_below),
        [*keys, "prob"],
        [cluster_col],
    )
    return ranked.groupBy(*keys, cluster_col).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(positives * negatives_below) AS won"),
        F.expr("sum(negatives * positives_below) AS lost"),
    )
