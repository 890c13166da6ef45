"""Spatial block cross-validation of per-fire models.

Leave-one-out validation costs one fit per basin and leaks the basin's neighbours into the training data, which inflates
the metrics. Basin ids are hierarchical, so basins with adjacent ids drain into the same river. Each fire is therefore
split into a few blocks of contiguous ids, and needs one fit per block regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.model.per_fire import held_out_fold_probabilities
from burnshed.model.settings import CALIBRATION_FOLDS, ForestSettings
from burnshed.model.validation import SKILL_METRICS, round_metrics
from burnshed.operators.metrics import compute_probability_metrics
from burnshed.operators.ordering import range_partition, with_running_totals
from burnshed.operators.partitioning import join_lookup
from burnshed.workspace import (
    make_unique_path,
    materialize,
    write_and_reload,
    temporary_stages,
)

CV_BLOCKS = 5


def build_block_cv_plan(basins: DataFrame, num_blocks: int = CV_BLOCKS) -> DataFrame:
    """Explode each basin into one row per zero-based ``cv_fold`` of its fire, with ``is_test`` set for its own block.

    Basins must have a ``fire_id`` and a unique ``huc_id``. A fire's block sizes differ by at most one, and a fire with
    fewer than ``num_blocks`` basins gets one block per basin. No fire has to fit in a single task.
    """
    if num_blocks < 2:
        raise ValueError(
            f"Cross-validation needs two blocks at least; got {num_blocks}."
        )
    basins = basins.drop("cv_fold", "is_test")
    partitioned_df = range_partition(basins, ["fire_id"], ["huc_id"])
    fire_sizes_df = partitioned_df.groupBy("fire_id").agg(
        F.expr("count(*) AS _size"), F.expr(f"least(count(*), {num_blocks}) AS _blocks")
    )
    indexed_df = with_running_totals(
        partitioned_df, ["fire_id"], ["huc_id"], _place=F.lit(1)
    )
    return (
        join_lookup(
            indexed_df, materialize(fire_sizes_df), ["fire_id"], spread_by=["huc_id"]
        )
        .withColumn("cv_fold", F.expr("explode(sequence(0, int(_blocks) - 1))"))
        .select(
            *basins.columns,
            "cv_fold",
            F.expr("cv_fold = (_place - 1) * _blocks div _size AS is_test"),
        )
    )


def summarize_block_folds(plan: DataFrame) -> DataFrame:
    """Summarize each fold of a labelled :func:`build_block_cv_plan`: test id range, train/test counts and ``is_modelled``."""
    folds_df = plan.groupBy("fire_id", "cv_fold").agg(
        F.expr("min(huc_id) FILTER (WHERE is_test) AS first_huc_id"),
        F.expr("max(huc_id) FILTER (WHERE is_test) AS last_huc_id"),
        F.expr("count_if(is_test) AS n_test"),
        F.expr("count_if(is_test AND debris_flow = 1) AS n_test_positive"),
        F.expr("count_if(NOT is_test) AS n_train"),
        F.expr("count_if(NOT is_test AND debris_flow = 1) AS n_train_positive"),
    )
    return folds_df.selectExpr(
        "*",
        f"least(n_train_positive, n_train - n_train_positive) >= {CALIBRATION_FOLDS} AS is_modelled",
    )


def evaluate_by_fire(
    basins: DataFrame,
    settings: ForestSettings = ForestSettings(),
    num_blocks: int = CV_BLOCKS,
) -> DataFrame:
    """Return each fire's sample counts, total and modelled fold counts, and metrics on pooled out-of-fold probabilities.

    ``brier_skill`` is the relative reduction in Brier score against a baseline that predicts the mean label of the other
    blocks. At 0 or below, the per-fire model is no better than the baseline. It is null if the baseline has zero error.
    """
    spark = basins.sparkSession
    with temporary_stages(spark):
        predictions_df = materialize(
            held_out_fold_probabilities(
                build_block_cv_plan(basins, num_blocks), settings
            )
        )
        fire_stats_df = predictions_df.groupBy("fire_id").agg(
            F.expr("count(*) AS n_samples"),
            F.expr("count_if(debris_flow = 1) AS n_positive"),
            F.expr("max(cv_fold) + 1L AS n_folds"),
            F.expr("count(DISTINCT if(is_modelled, cv_fold, null)) AS n_modelled"),
            F.expr(
                "try_divide(sum(pow(prob - debris_flow, 2)), sum(pow(base_rate - debris_flow, 2))) AS error_left"
            ),
        )
        metrics_df = compute_probability_metrics(predictions_df, ["fire_id"]).select(
            "fire_id", *SKILL_METRICS
        )
        result_df = fire_stats_df.join(metrics_df, "fire_id").withColumn(
            "brier_skill", 1 - F.col("error_left")
        )
        result_df = result_df.select(
            *fire_stats_df.drop("error_left").columns,
            *round_metrics(*SKILL_METRICS, "brier_skill"),
        )
        return write_and_reload(result_df, make_unique_path(spark, "fire-skill"))
