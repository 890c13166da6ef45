"""Configuration for a hazard run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from burnshed.functions.burn import STANDARD_RANGES, ClassRanges
from burnshed.functions.crs import LONLAT, normalize_crs_name
from burnshed.model.settings import ForestSettings
from burnshed.operators.hazard import (
    DEFAULT_WEIGHTS,
    UNSCORED_TIER,
    Weights,
    validate_weights,
)
from burnshed.operators.rain import GRID_SPACING_DEG, TRIGGER_MM, WINDOWS_H
from burnshed.operators.terrain import (
    RUGGEDNESS_WINDOW,
    SLOPE_PERCENTILES,
    window_reach,
)
from burnshed.sinks.products import FORMATS
from burnshed.sources.rain import RAIN_VARIABLE


@dataclass(frozen=True)
class HazardSettings:
    """Tunable parameters of the hazard pipeline, validated on construction so that invalid values fail fast.

    Rasters are first reprojected to ``crs``; if ``dem_cell_size_m`` is set, elevation is resampled to that cell size.
    ``with_drainage`` adds the ``max_flow_accum`` feature. ``event_name``, ``event_start`` and ``event_end`` override
    the per-fire values for this run. ``formats`` selects the outputs: ``html`` reports and the ``parquet`` basin table.
    """

    event_name: str | None = None
    event_start: date | None = None
    event_end: date | None = None
    formats: Sequence[str] = FORMATS
    crs: str = LONLAT
    dem_cell_size_m: float | None = None
    severity_ranges: ClassRanges = field(default_factory=lambda: dict(STANDARD_RANGES))
    slope_percentiles: Sequence[float] = SLOPE_PERCENTILES
    ruggedness_window: int = RUGGEDNESS_WINDOW
    with_drainage: bool = False
    rain_variable: str = RAIN_VARIABLE
    rain_spacing_deg: float = GRID_SPACING_DEG
    rain_windows_h: Sequence[int] = WINDOWS_H
    rain_trigger_mm: float = TRIGGER_MM
    weights: Weights = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    unscored_tier: str | None = UNSCORED_TIER
    forest: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        object.__setattr__(self, "crs", normalize_crs_name(self.crs))
        validate_weights(self.weights)
        window_reach(self.ruggedness_window)
        if unknown_formats := sorted(set(self.formats) - set(FORMATS)):
            raise ValueError(
                f"Unknown formats {unknown_formats}; choose from {list(FORMATS)}."
            )
        for field_name in ("event_start", "event_end"):
            if isinstance(value := getattr(self, field_name), str):
                object.__setattr__(self, field_name, date.fromisoformat(value))

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> HazardSettings:
        """Build settings from parsed TOML or JSON, where ``forest`` is a nested table."""
        return cls(**{**config, "forest": ForestSettings(**config.get("forest", {}))})
