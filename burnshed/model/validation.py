"""Leave-one-group-out cross-validation and permutation feature importance."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burnshed.functions.numeric import round_half_even
from burnshed.model.examples import Examples, HoldoutGroup
from burnshed.model.features import to_examples
from burnshed.model.forest import CalibratedForest, get_fit_parallelism
from burnshed.model.settings import CALIBRATION_FOLDS, ForestSettings
from burnshed.operators.metrics import compute_probability_metrics
from burnshed.operators.ordering import with_row_number
from burnshed.operators.outcomes import basin_region, predict_label
from burnshed.operators.partitioning import (
    repartition_round_robin,
    join_lookup,
    attach_scalar_columns,
)
from burnshed.sinks.files import make_folder
from burnshed.workspace import (
    make_unique_path,
    run_with_concurrency_limit,
    materialize,
    materialize_with_metrics,
    temporary_stages,
)

SKILL_METRICS = ("auc_roc", "brier_score", "f1", "ece")
METRIC_DECIMALS = 4

# Approximate driver memory used per tree node while MLlib trains and broadcasts a tree.
_NODE_BYTES = 600
_PERMUTED_BASINS_PER_TASK = 25_000


def build_fold_plan(basins: DataFrame, group: Column | None = None) -> DataFrame:
    """Return one row per basin and ``fold_group``, with ``is_test`` true where it matches the ``basin_group``.

    Basins are grouped by region unless ``group`` is given. Basins with a null group form a single group.
    """
    grouped = _with_group(basins, group).withColumn("_plan", F.lit(0))
    folds = materialize(
        grouped.selectExpr("_plan", "basin_group AS fold_group").distinct()
    )
    plan = join_lookup(
        materialize(grouped), folds, ["_plan"], spread_by=basins.columns
    ).drop("_plan")
    return plan.withColumn("is_test", F.col("basin_group") == F.col("fold_group"))


def predict_out_of_fold(
    basins: DataFrame,
    settings: ForestSettings = ForestSettings(),
    group: Column | None = None,
) -> DataFrame:
    """Score each labelled basin with a model fitted and calibrated without its group, and materialize the result.

    The examples are prepared once for all folds, and :func:`get_max_concurrent_folds` limits how many run at a time.
    If the training groups have fewer than three basins of either label, the prediction falls back to their mean
    label, or to 0.5 if they have no basins.
    """
    return predict_held_out_groups(
        prepare_grouped_examples(basins, settings, group), settings
    )


def prepare_grouped_examples(
    basins: DataFrame, settings: ForestSettings, group: Column | None = None
) -> Examples:
    """Prepare examples for reuse across :func:`predict_held_out_groups` calls with the same features and seed."""
    with temporary_stages(basins.sparkSession):
        return Examples.prepare(_with_group(basins, group), settings, grouped=True)


def predict_held_out_groups(examples: Examples, settings: ForestSettings) -> DataFrame:
    """Like :func:`predict_out_of_fold`, but for examples that are already prepared."""
    spark = examples.rows.sparkSession
    output_dir = make_unique_path(examples.rows.sparkSession, "held-out")
    schema_ddl = (
        "huc_id string, fold_group string, debris_flow int, debris_flow_prob double"
    )

    def predict_fold(held_out: HoldoutGroup) -> DataFrame:
        train_examples = examples.without(held_out)
        test_df = examples.rows.where(F.col("basin_group") == held_out.name)
        if min(train_examples.counts) < CALIBRATION_FOLDS:
            mean_label = (
                train_examples.counts.positives / sum(train_examples.counts)
                if any(train_examples.counts)
                else 0.5
            )
            scored = test_df.withColumn("debris_flow_prob", F.lit(mean_label))
        else:
            scored = CalibratedForest(settings).fit_and_score(train_examples, test_df)
        return scored.withColumnRenamed("basin_group", "fold_group").to(
            StructType.fromDDL(schema_ddl)
        )

    def write_fold(fold_index: int, held_out: HoldoutGroup) -> None:
        with temporary_stages(spark):
            predict_fold(held_out).write.parquet(f"{output_dir}/{fold_index}")

    make_folder(spark, output_dir)
    fold_jobs = (
        partial(write_fold, *indexed_group)
        for indexed_group in enumerate(examples.groups())
    )
    run_with_concurrency_limit(
        spark,
        fold_jobs,
        lambda: get_max_concurrent_folds(
            sum(examples.counts), settings, *_get_cluster_capacity(spark)
        ),
    )
    predictions = spark.read.schema(schema_ddl).parquet(
        output_dir, recursiveFileLookup=True
    )
    return predictions.withColumn(
        "debris_flow_pred", predict_label(F.col("debris_flow_prob"))
    )


def get_max_concurrent_folds(
    num_examples: int, settings: ForestSettings, cores: int, driver_bytes: int
) -> int:
    """Return enough concurrent folds to keep every core busy, plus one to run while another is being calibrated.

    The only cap is memory: the trees of all running folds must fit in half of the driver's memory.
    """
    nodes_per_fold = (
        CALIBRATION_FOLDS
        * settings.trees
        * min(
            2 ** (settings.max_depth + 1),
            2 * num_examples // settings.min_leaf_rows + 1,
        )
    )
    target_concurrency = (
        math.ceil(cores / get_fit_parallelism(num_examples, settings)) + 1
    )
    return max(
        min(target_concurrency, driver_bytes // 2 // (nodes_per_fold * _NODE_BYTES)), 1
    )


def pool_predictions(predictions: DataFrame) -> DataFrame:
    """Pool scored basins into a single group, keyed by ``scope``, as input for :mod:`burnshed.operators.metrics`."""
    return predictions.select(
        F.lit("all").alias("scope"),
        F.col("debris_flow_prob").alias("prob"),
        "debris_flow",
    )


def round_metrics(*names: str) -> list[Column]:
    """Round the named metric columns to their reporting precision."""
    return [round_half_even(F.col(name), METRIC_DECIMALS).alias(name) for name in names]


def compute_pooled_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_folds`` and metrics pooled over all out-of-fold predictions, not averaged over folds."""
    metrics = compute_probability_metrics(
        pool_predictions(predictions), ["scope"]
    ).select(*round_metrics(*SKILL_METRICS))
    return attach_scalar_columns(
        predictions.selectExpr("int(count(DISTINCT fold_group)) AS n_folds"), metrics
    )


def cross_validate(
    basins: DataFrame,
    settings: ForestSettings = ForestSettings(),
    group: Column | None = None,
) -> DataFrame:
    """Run leave-one-group-out cross-validation and return the result of :func:`compute_pooled_metrics`."""
    return compute_pooled_metrics(predict_out_of_fold(basins, settings, group))


def permutation_importance(model: CalibratedForest, basins: DataFrame) -> DataFrame:
    """Compute the drop in ROC AUC when each feature in turn is permuted across all labelled basins.

    Basins are ordered by a seeded hash and the feature is cyclically shifted by one row, which gives
    a true permutation of the whole column with a single join.
    """
    model.require_fitted()
    feature_names = model.settings.features
    examples = to_examples(basins, feature_names, F.lit("all").alias("scope"))
    order_by = [F.xxhash64("huc_id", F.lit(model.settings.seed)), "huc_id"]
    numbered, metrics = materialize_with_metrics(
        with_row_number(examples, ["scope"], order_by, "seat"), seats=F.count("*")
    )
    shifted = numbered.select(
        (F.col("seat") % metrics["seats"] + 1).alias("seat"),
        F.col("features").alias("borrowed"),
    )
    pairs = repartition_round_robin(
        numbered.join(shifted, "seat"), metrics["seats"] // _PERMUTED_BASINS_PER_TASK
    )
    variants = pairs.selectExpr(
        "*", f"explode(sequence(-1, {len(feature_names) - 1})) AS shuffled"
    )
    permuted_features = F.expr(
        "transform(features, (value, index) -> if(index = shuffled, borrowed[index], value))"
    )
    predictions = model.with_probability(variants, "prob", permuted_features).select(
        "shuffled", "debris_flow", "prob"
    )
    auc_scores = materialize(
        compute_probability_metrics(materialize(predictions), ["shuffled"]).select(
            "shuffled", "auc_roc"
        )
    )
    baseline = auc_scores.where("shuffled = -1").select(F.max("auc_roc")).scalar()
    return auc_scores.where("shuffled >= 0").select(
        F.lit(list(feature_names))[F.col("shuffled")].alias("feature"),
        baseline.alias("baseline_auc"),
        F.col("auc_roc").alias("permuted_auc"),
        (baseline - F.col("auc_roc")).alias("importance"),
    )


def _get_cluster_capacity(spark: SparkSession) -> tuple[int, int]:
    """Return the cluster's current core count and the driver's maximum heap size in bytes."""
    return (
        spark.sparkContext.defaultParallelism,
        getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory(),
    )


def _with_group(basins: DataFrame, group: Column | None) -> DataFrame:
    group_name = (basin_region() if group is None else group).cast("string")
    return basins.withColumn("basin_group", F.coalesce(group_name, F.lit("")))
