"""Input features and hyperparameters of the debris-flow model."""

from __future__ import annotations

from dataclasses import dataclass

from burnshed.operators.calibration import METHODS

# The model's input features, in feature vector order.
FEATURES = (
    "pct_high_severity",
    "mean_dnbr",
    "slope_p90",
    "slope_p75",
    "slope_mean",
    "tri_mean",
    "elevation_range",
    "max_accum_24h_mm",
    "max_accum_72h_mm",
    "precip_exceedance_flag",
    "burn_area_km2",
)

# A model has one forest per fold, each calibrated on its held-out fold.
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters of a calibrated random forest.

    ``max_bins`` limits the candidate split points per feature. ``min_leaf_rows`` counts rows of the tree's bootstrap
    sample, in which a basin can appear more than once. ``fire_sample_rows`` caps the labelled basins used to train a
    per-fire model. A model over all fires trains on every labelled basin, capped at ``training_rows`` if that is set.
    Both samples are stratified by label, and all basins are scored regardless of sampling.
    """

    trees: int = 500
    max_depth: int = 8
    min_leaf_rows: int = 5
    seed: int = 42
    calibration: str = "sigmoid"
    features: tuple[str, ...] = FEATURES
    max_bins: int = 32
    fire_sample_rows: int = 10_000
    training_rows: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if self.calibration not in METHODS:
            raise ValueError(
                f"Calibration must be one of {METHODS}; got {self.calibration!r}."
            )
        if (
            min(
                self.trees,
                self.max_depth,
                self.min_leaf_rows,
                len(self.features),
                self.max_bins - 1,
            )
            < 1
        ):
            raise ValueError(
                f"A forest needs trees, depth, leaf rows, features and two bins or more; got {self}."
            )
        if any(
            limit is not None and limit < 2 * CALIBRATION_FOLDS
            for limit in (self.fire_sample_rows, self.training_rows)
        ):
            raise ValueError(
                f"A sample needs room for {CALIBRATION_FOLDS} basins of each label; got {self}."
            )

    @property
    def features_per_split(self) -> int:
        """Number of randomly sampled candidate features at each node."""
        return int(len(self.features) ** 0.5)
