"""Build and fingerprint the model's feature matrix."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.functions.numeric import finite_or_null
from burnshed.model.settings import FEATURES
from burnshed.operators.outcomes import basin_region, with_labels

logger = logging.getLogger(__name__)


def feature_columns(
    basins: DataFrame, features: Sequence[str] = FEATURES
) -> list[Column]:
    """Return the features as doubles, in order. Missing values become 0, as do missing columns, which log a warning."""
    input_cols = set(basins.columns)
    if missing_cols := [name for name in features if name not in input_cols]:
        logger.warning(
            "The input lacks the features %s; they count as 0.", missing_cols
        )
    return [
        (
            F.coalesce(finite_or_null(name), F.lit(0.0))
            if name in input_cols
            else F.lit(0.0)
        ).alias(name)
        for name in features
    ]


def feature_vector(basins: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the features into an array. Single precision keeps rounding noise in distributed sums out of the trees."""
    return F.array(*feature_columns(basins, features)).cast("array<float>")


def to_examples(
    basins: DataFrame, features: Sequence[str], *extra_cols: str | Column
) -> DataFrame:
    """Convert labelled basins to training examples: ``huc_id``, a ``features`` array, ``debris_flow`` and ``extra_cols``."""
    label = F.expr("int(debris_flow <=> 1) AS debris_flow")
    return basins.select(
        "huc_id", feature_vector(basins, features).alias("features"), label, *extra_cols
    )


def training_matrix(
    basins: DataFrame, labels: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``huc_id``, the zero-imputed features and the ``debris_flow`` label."""
    return with_labels(
        basins.select("huc_id", *feature_columns(basins, features)), labels
    )


def fingerprint_columns(features: Sequence[str] = FEATURES) -> list[Column]:
    """Return aggregates for a training matrix: row counts and a content hash independent of row order and file layout."""
    hash_sum = F.sum(
        F.xxhash64("huc_id", *features, "debris_flow").cast("decimal(38, 0)")
    )
    return [
        F.count("*").alias("n_samples"),
        F.count_if(F.col("debris_flow") == 1).alias("n_positive"),
        F.substring(F.md5(F.concat_ws(":", F.count("*"), hash_sum)), 1, 8).alias(
            "data_hash"
        ),
    ]


def compute_fingerprints(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute a fingerprint for the whole matrix (``data_scope`` 'all') and for each region."""
    scoped_df = matrix.withColumn(
        "data_scope", F.explode(F.array(F.lit("all"), basin_region()))
    )
    return scoped_df.groupBy("data_scope").agg(*fingerprint_columns(features))
