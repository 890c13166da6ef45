"""Calibrated random forest that predicts each basin's debris-flow probability.

Small tables are trained and scored with MLlib, and large ones with :mod:`burnshed.model.binned`. Both backends train on
every row with the same algorithm, but use different random number streams.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import asdict
from functools import partial, reduce
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.model.binned import MAX_BINS, MAX_DEPTH, BinnedForest, fit_binned_forest
from burnshed.model.examples import Examples, get_task_count
from burnshed.model.features import feature_vector
from burnshed.model.mllib import MllibForest, ForestLearner, load_forest
from burnshed.model.settings import CALIBRATION_FOLDS, ForestSettings
from burnshed.operators.calibration import apply_calibration, fit_curves
from burnshed.operators.metrics import count_labels_by_score
from burnshed.operators.outcomes import DECISION_THRESHOLD, predict_label
from burnshed.sinks.files import read_text, write_text
from burnshed.sinks.publishing import publishing, require_published
from burnshed.workspace import run_concurrently, materialize, temporary_stages

logger = logging.getLogger(__name__)

# MLlib parallelizes over rows but not trees, so a forest is trained in concurrent batches of at most this many trees.
_GROVE_TREES = 125
# Above this many examples, MLlib's per-row, per-tree cost dominates the runtime.
_MLLIB_EXAMPLES = 50_000
_SCORE_COLUMNS = tuple(f"_score_{fold}" for fold in range(CALIBRATION_FOLDS))


class CalibratedForest:
    """An ensemble of three random forests, each trained on two folds and calibrated on the third, then averaged.

    A fitted model holds only its trees and calibration curves, whose size is bounded by the settings: at most
    ``trees * 2 ** (max_depth + 1)`` nodes per forest, regardless of the training set size.
    """

    def __init__(self, settings: ForestSettings = ForestSettings()) -> None:
        self.settings = settings
        self.importances: dict[str, float] | None = None
        self._forests: list[MllibForest | BinnedForest] = []
        self._curves: list[dict[str, Any]] = []

    def fit(self, basins: DataFrame, with_importances: bool = True) -> CalibratedForest:
        """Train on basins that have ``huc_id``, the features and the label ``debris_flow``.

        Feature importances require training a fourth forest, which single-use models can skip.
        """
        with temporary_stages(basins.sparkSession):
            return self.fit_examples(
                Examples.prepare(basins, self.settings), with_importances
            )

    def fit_examples(
        self, prepared: Examples, with_importances: bool = False
    ) -> CalibratedForest:
        """Like :meth:`fit`, but on prepared examples that can be shared between models."""
        with temporary_stages(prepared.rows.sparkSession):
            sample = self._drawn(prepared)
            self._train(
                sample.with_folds().withColumn("is_wanted", F.lit(False)),
                sum(sample.counts),
                with_importances,
            )
        return self

    def fit_and_score(
        self, prepared: Examples, test_df: DataFrame | None = None
    ) -> DataFrame:
        """Fit, then add ``debris_flow_prob`` to ``test_df`` (same schema) if given, or otherwise to the prepared rows.

        These rows are scored in the calibration pass, so each forest's trees are sent to the executors only once.
        """
        sample = self._drawn(prepared)
        scoring_df = prepared.rows if test_df is None else test_df
        examples = sample.with_folds().withColumn(
            "is_wanted", F.lit(scoring_df is sample.rows)
        )
        if scoring_df is not sample.rows:
            examples = examples.unionByName(
                scoring_df.withColumn("is_wanted", F.lit(True)),
                allowMissingColumns=True,
            )
        score_aggs = (
            F.expr(f"max(prob) FILTER (WHERE forest = {fold}) AS {name}")
            for fold, name in enumerate(_SCORE_COLUMNS)
        )
        scores_df = self._train(examples, sum(sample.counts)).where("is_wanted")
        scores_df = scores_df.groupBy(*scoring_df.drop("features").columns).agg(
            *score_aggs
        )
        return self._with_calibrated_mean(scores_df, "debris_flow_prob")

    def with_probability(
        self,
        basins: DataFrame,
        output_col: str = "debris_flow_prob",
        features: Column | None = None,
    ) -> DataFrame:
        """Add the probability to a batch or streaming DataFrame, using its feature columns or a preassembled array."""
        self.require_fitted()
        if features is None:
            features = feature_vector(basins, self.settings.features)
        for forest, score_col in zip(self._forests, _SCORE_COLUMNS):
            basins = _with_score(basins, forest, features, score_col)
        return self._with_calibrated_mean(basins, output_col)

    def score(
        self, basins: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> DataFrame:
        """Add ``debris_flow_prob`` and the 0/1 prediction ``debris_flow_pred``."""
        scored_df = self.with_probability(basins)
        return scored_df.withColumn(
            "debris_flow_pred", predict_label(F.col("debris_flow_prob"), threshold)
        )

    def require_fitted(self) -> None:
        """Raise unless the model has been fitted or loaded."""
        if not self._forests:
            raise RuntimeError("The model is not fitted.")

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the three forests under ``forests``, and the settings, curves and importances as ``model.json``."""
        self.require_fitted()
        metadata = {
            "settings": asdict(self.settings),
            "curves": self._curves,
            "importances": self.importances,
        }
        metadata["binned"] = isinstance(self._forests[0], BinnedForest)
        with publishing(spark, path, "forests", "model.json") as staging_path:
            writers = (
                partial(forest.save, spark) if metadata["binned"] else forest.save
                for forest in self._forests
            )
            save_jobs = (
                partial(write, f"{staging_path}/forests/{fold}")
                for fold, write in enumerate(writers)
            )
            run_concurrently(spark, *save_jobs)
            write_text(
                spark, f"{staging_path}/model.json", json.dumps(metadata, indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalibratedForest:
        """Load the model most recently saved under ``path``."""
        require_published(spark, path)
        metadata = json.loads(read_text(spark, f"{path}/model.json"))
        model = cls(ForestSettings(**metadata["settings"]))
        loader = BinnedForest.load if metadata.get("binned") else load_forest
        load_jobs = (
            partial(loader, spark, f"{path}/forests/{fold}")
            for fold in range(CALIBRATION_FOLDS)
        )
        model._forests = run_concurrently(spark, *load_jobs)
        model._curves, model.importances = metadata["curves"], metadata["importances"]
        return model

    def _drawn(self, prepared: Examples) -> Examples:
        if min(prepared.counts) < CALIBRATION_FOLDS:
            raise ValueError(
                f"Training needs at least {CALIBRATION_FOLDS} basins of each label; got {prepared.counts}."
            )
        sample = prepared.at_most(self.settings.training_rows)
        logger.info("Training on %s of %d basins.", sample.counts, sum(prepared.counts))
        return sample

    def _train(
        self, examples: DataFrame, num_examples: int, with_importances: bool = False
    ) -> DataFrame:
        """Fit on the ``num_examples`` rows that have a ``fold``.

        Returns each ``forest``'s uncalibrated ``prob`` for its held-out fold and for rows flagged ``is_wanted``.
        """

        def fit_fold(fold: int) -> tuple[MllibForest | BinnedForest, DataFrame | None]:
            # The extra fold index used for importances matches no rows, so that forest trains on all examples.
            train_fraction = (
                CALIBRATION_FOLDS - (fold < CALIBRATION_FOLDS)
            ) / CALIBRATION_FOLDS
            forest = _fit_forest(
                examples.where(F.col("fold") != fold),
                self.settings,
                num_examples,
                train_fraction,
            )
            scoring_df = examples.where(f"is_wanted OR fold = {fold}").withColumn(
                "forest", F.lit(fold)
            )
            return forest, (
                _with_score(scoring_df, forest, F.col("features"), "prob")
                if fold < CALIBRATION_FOLDS
                else None
            )

        jobs = (
            partial(fit_fold, fold)
            for fold in range(CALIBRATION_FOLDS + with_importances)
        )
        forests, scored_dfs = zip(*run_concurrently(examples.sparkSession, *jobs))
        scores_df = materialize(
            reduce(DataFrame.union, scored_dfs[:CALIBRATION_FOLDS]).drop("features")
        )
        with temporary_stages(examples.sparkSession):
            counts_df = count_labels_by_score(
                scores_df.where("fold = forest"), ["fold"]
            )
            curves = sorted(
                fit_curves(counts_df, ["fold"], self.settings.calibration).take(
                    CALIBRATION_FOLDS
                )
            )
        self._forests, self._curves = list(forests[:CALIBRATION_FOLDS]), [
            _round_calibration_params(row["curve"].asDict()) for row in curves
        ]
        self.importances = (
            _rank_importances(forests[CALIBRATION_FOLDS], self.settings)
            if with_importances
            else None
        )
        return scores_df

    def _with_calibrated_mean(self, scored_df: DataFrame, output_col: str) -> DataFrame:
        curves = (
            F.from_json(F.lit(json.dumps(curve)), _calibration_schema(curve))
            for curve in self._curves
        )
        fold_probs = (
            apply_calibration(self.settings.calibration, F.col(score_col), curve)
            for score_col, curve in zip(_SCORE_COLUMNS, curves)
        )
        return scored_df.withColumn(
            output_col, sum(fold_probs) / CALIBRATION_FOLDS
        ).drop(*_SCORE_COLUMNS)


def compute_gini_importances(
    basins: DataFrame, settings: ForestSettings = ForestSettings()
) -> dict[str, float]:
    """Fit one uncalibrated forest on the labelled basins and return its Gini importances in descending order."""
    with temporary_stages(basins.sparkSession):
        examples = Examples.prepare(basins, settings)
    if sum(examples.counts) < 2:
        raise ValueError(
            f"A forest needs at least two basins; got {sum(examples.counts)}."
        )
    sample = examples.at_most(settings.training_rows)
    return _rank_importances(
        _fit_forest(sample.rows, settings, sum(sample.counts)), settings
    )


def get_fit_parallelism(num_examples: int, settings: ForestSettings) -> int:
    """Return how many tasks can run concurrently when fitting one model on ``num_examples`` examples."""
    return (
        CALIBRATION_FOLDS
        * len(_get_tree_batch_sizes(settings))
        * get_task_count(min(num_examples, settings.training_rows or num_examples))
    )


def _get_tree_batch_sizes(settings: ForestSettings) -> list[int]:
    num_batches = math.ceil(settings.trees / _GROVE_TREES)
    return [
        len(range(batch_idx, settings.trees, num_batches))
        for batch_idx in range(num_batches)
    ]


def _fit_forest(
    examples: DataFrame,
    settings: ForestSettings,
    num_examples: int,
    train_fraction: float = 1,
) -> MllibForest | BinnedForest:
    """Fit a forest on ``train_fraction`` of a model's ``num_examples``. All forests of a model use the same backend."""
    if (
        num_examples > _MLLIB_EXAMPLES
        and settings.max_depth <= MAX_DEPTH
        and settings.max_bins <= MAX_BINS
    ):
        return fit_binned_forest(
            examples,
            round(num_examples * train_fraction),
            settings,
            _get_tree_batch_sizes(settings),
        )
    return _fit_mllib_forest(examples, settings)


def _fit_mllib_forest(examples: DataFrame, settings: ForestSettings) -> MllibForest:
    """Fit a regression forest that predicts the leaf's fraction of positive labels, averaged over its trees.

    The variance of 0/1 labels is half their Gini impurity, so the splits match a classifier's. MLlib's classifier would
    merge sibling leaves with the same majority class, coarsening the probabilities, and be serialized with every task.
    """
    make_learner = partial(
        ForestLearner,
        featuresCol="_vector",
        labelCol="debris_flow",
        predictionCol="_share",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        featureSubsetStrategy=str(settings.features_per_split),
        seed=settings.seed,
        # Cache each row's node id to avoid traversing every tree again at each level.
        cacheNodeIds=True,
    )
    spark = examples.sparkSession
    train_df = examples.select(
        array_to_vector("features").alias("_vector"), "debris_flow"
    )

    def fit_subforest(batch_idx: int, num_trees: int) -> MllibForest:
        # MLlib adds the partition index to the seed, so space the batch seeds far apart to avoid collisions.
        return make_learner(
            numTrees=num_trees, seed=settings.seed + (batch_idx << 32)
        ).fit(train_df)

    subforests = run_concurrently(
        spark,
        *(
            partial(fit_subforest, *batch)
            for batch in enumerate(_get_tree_batch_sizes(settings))
        ),
    )
    return make_learner().joined(spark, subforests)


def _with_score(
    df: DataFrame, forest: MllibForest | BinnedForest, features: Column, output_col: str
) -> DataFrame:
    if isinstance(forest, BinnedForest):
        return df.withColumn(output_col, forest.score(features))
    predictions_df = forest.transform(
        df.withColumn("_vector", array_to_vector(features))
    )
    return predictions_df.withColumn(output_col, F.col("_share")).drop(
        "_vector", "_share"
    )


def _round_calibration_params(curve: dict[str, Any]) -> dict[str, Any]:
    """Round the sigmoid coefficients, whose last digits depend on the summation order across tasks."""
    return {
        name: value if isinstance(value, list) else round(value, 9)
        for name, value in curve.items()
    }


def _calibration_schema(curve: dict[str, Any]) -> str:
    return ", ".join(
        f"`{name}` {'array<double>' if isinstance(value, list) else 'double'}"
        for name, value in curve.items()
    )


def _rank_importances(
    forest: MllibForest | BinnedForest, settings: ForestSettings
) -> dict[str, float]:
    importances = (
        forest.importances()
        if isinstance(forest, BinnedForest)
        else forest.featureImportances.toArray()
    )
    named_importances = zip(
        settings.features,
        (
            importances.tolist()
            if importances.any()
            else [1 / len(importances)] * len(importances)
        ),
    )
    return dict(sorted(named_importances, key=lambda item: (-item[1], item[0])))
