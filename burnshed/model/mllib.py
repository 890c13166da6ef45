"""MLlib random forest wrappers that keep the trees in the JVM.

PySpark wraps every tree in a Python object whenever a forest is fitted or loaded. For 500 trees that takes seconds,
and this package never inspects individual trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

_MODEL_CLASS = "org.apache.spark.ml.regression.RandomForestRegressionModel"
_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"


class MllibForest(RandomForestRegressionModel):
    """A fitted forest without Python wrappers for its trees."""

    trees = None


class ForestLearner(RandomForestRegressor):
    """Estimator that fits a :class:`MllibForest`."""

    def _create_model(self, java_model: JavaObject) -> MllibForest:
        return MllibForest(java_model)

    def joined(
        self, spark: SparkSession, subforests: Sequence[MllibForest]
    ) -> MllibForest:
        """Merge ``subforests`` into one forest with this learner's params. Their tree counts must sum to ``numTrees``."""
        trees = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, _TREE_CLASS), self.getNumTrees()
        )
        offset = 0
        for subforest_trees in (
            subforest._java_obj.trees() for subforest in subforests
        ):
            getattr(spark._jvm, "java.lang.System").arraycopy(
                subforest_trees, 0, trees, offset, len(subforest_trees)
            )
            offset += len(subforest_trees)
        return self._copyValues(
            MllibForest(
                getattr(spark._jvm, _MODEL_CLASS)(
                    self.uid, trees, subforests[0].numFeatures
                )
            )
        )


def load_forest(spark: SparkSession, path: str) -> MllibForest:
    """Load a forest saved in MLlib's format."""
    reader = getattr(spark._jvm, _MODEL_CLASS).read()
    return MllibForest(reader.session(spark._jsparkSession).load(path))
