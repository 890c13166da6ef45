"""Evaluate how well the model generalizes to unseen fires, and how many labelled basins it needs to do so.

Leave-one-group-out cross-validation requires one fit per group. This module uses grouped k-fold cross-validation
instead, so the number of fits does not depend on the number of fires in the archive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.model.settings import ForestSettings
from burnshed.model.validation import (
    prepare_grouped_examples,
    predict_out_of_fold,
    predict_held_out_groups,
    round_metrics,
)
from burnshed.operators.metrics import compute_probability_metrics
from burnshed.operators.ordering import (
    range_partition_with_metrics,
    with_running_totals,
)
from burnshed.operators.partitioning import join_lookup
from burnshed.operators.uncertainty import compute_roc_auc_intervals
from burnshed.workspace import (
    make_unique_path,
    materialize,
    write_and_reload,
    temporary_stages,
)

GROUP_FOLDS = 5

_METRIC_COLUMNS = ("auc_roc", "auc_low", "auc_high", "brier_score", "f1", "ece")


def with_group_folds(
    basins: DataFrame,
    group_col: str = "fire_id",
    folds: int = GROUP_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``cv_fold`` shared by all basins with the same ``group_col``. Nulls form a single group.

    Groups are ordered by a seeded hash and split into folds by cumulative row count. A fold therefore deviates from
    its target size by at most the size of the largest group, and can be empty only if a group exceeds that target.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs two folds at least; got {folds}.")
    # Wrap the group in a struct to make the join key null-safe.
    grouped = basins.drop("cv_fold").withColumn("_group", F.struct(group_col))
    group_sizes = grouped.groupBy("_group").count().withColumn("line", F.lit(0))
    order_by = [F.xxhash64(F.lit(seed), "_group"), "_group"]
    partitioned, metrics = range_partition_with_metrics(
        group_sizes, ["line"], order_by, basins=F.sum("count")
    )
    fold_assignments = with_running_totals(
        partitioned, ["line"], order_by, reached=F.col("count")
    ).selectExpr(
        "_group",
        f"int((2 * reached - count) * {folds} div {2 * (metrics['basins'] or 1)}) AS cv_fold",
    )
    return join_lookup(
        grouped, materialize(fold_assignments), ["_group"], spread_by=["huc_id"]
    ).drop("_group")


def evaluate_by_fold(
    basins: DataFrame,
    settings: ForestSettings = ForestSettings(),
    group_col: str = "fire_id",
    folds: int = GROUP_FOLDS,
) -> DataFrame:
    """Return grouped cross-validation metrics for each ``cv_fold``, plus pooled metrics under the fold 'all'.

    ``basins`` must have a unique ``huc_id``, the ``group_col`` column, the features and ``debris_flow``. Each output
    row has ``n_samples``, ``n_positive``, ``n_groups``, ``auc_roc`` with a 95% confidence interval clustered by group,
    ``brier_score``, ``f1`` and ``ece``.
    """
    spark = basins.sparkSession
    with temporary_stages(spark):
        basins_with_folds = materialize(
            with_group_folds(basins, group_col, folds, settings.seed)
        )
        predictions = predict_out_of_fold(basins_with_folds, settings, F.col("cv_fold"))
        exploded = predictions.withColumn(
            "cv_fold", F.explode(F.array("fold_group", F.lit("all")))
        )
        return write_and_reload(
            _compute_metrics(exploded, "cv_fold", basins_with_folds, group_col),
            make_unique_path(spark, "fold-skill"),
        )


def compute_learning_curve(
    basins: DataFrame,
    training_sizes: Sequence[int],
    settings: ForestSettings = ForestSettings(),
    group_col: str = "fire_id",
    folds: int = GROUP_FOLDS,
) -> DataFrame:
    """Return the pooled metrics of :func:`evaluate_by_fold` for each ``training_rows`` limit in ``training_sizes``.

    Once the curve plateaus, more rows only add training time. Every size is evaluated on all basins with the same
    folds, and the examples are prepared only once. A size of at least the number of basins trains on all of them.
    """
    if not (
        settings_by_size := [
            replace(settings, training_rows=size)
            for size in sorted(set(training_sizes))
        ]
    ):
        raise ValueError("A learning curve needs a bound at least.")
    spark = basins.sparkSession
    with temporary_stages(spark):
        basins_with_folds = materialize(
            with_group_folds(basins, group_col, folds, settings.seed)
        )
        examples = prepare_grouped_examples(
            basins_with_folds, settings, F.col("cv_fold")
        )
        predictions_by_size = (
            predict_held_out_groups(examples, run_settings).withColumn(
                "training_rows", F.lit(run_settings.training_rows).cast("long")
            )
            for run_settings in settings_by_size
        )
        curve = _compute_metrics(
            reduce(DataFrame.union, predictions_by_size),
            "training_rows",
            basins_with_folds,
            group_col,
        )
        return write_and_reload(curve, make_unique_path(spark, "learning-curve"))


def _compute_metrics(
    predictions: DataFrame, key: str, basins: DataFrame, group_col: str
) -> DataFrame:
    groups = basins.select("huc_id", F.col(group_col).alias("cluster"))
    samples = predictions.join(groups, "huc_id").selectExpr(
        key, "cluster", "debris_flow", "debris_flow_prob AS prob"
    )
    samples = materialize(samples)
    metrics = (
        compute_probability_metrics(samples, [key])
        .drop("auc_roc")
        .join(compute_roc_auc_intervals(samples, [key], "cluster"), key)
    )
    count_cols = ("n_samples", "n_positive", F.col("n_clusters").alias("n_groups"))
    return metrics.select(key, *count_cols, *round_metrics(*_METRIC_COLUMNS))
