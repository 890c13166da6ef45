"""Normalized burn ratio (NBR) and severity classification from its pre/post-fire difference (dNBR)."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnshed.functions.numeric import clip

ClassRanges = Mapping[str, tuple[float, float]]

# The seven burn-severity classes and their codes.
SEVERITY_CODES = {
    "enhanced_regrowth_high": -2,
    "enhanced_regrowth_low": -1,
    "unburned": 0,
    "low": 1,
    "moderate_low": 2,
    "moderate_high": 3,
    "high": 4,
}

# Standard dNBR range per class, as a half-open interval [low, high). Values in the gaps are classified as unburned.
STANDARD_RANGES: ClassRanges = {
    "enhanced_regrowth_high": (-500, -251),
    "enhanced_regrowth_low": (-250, -101),
    "unburned": (-100, 99),
    "low": (100, 269),
    "moderate_low": (270, 439),
    "moderate_high": (440, 659),
    "high": (660, 1300),
}

# The same thresholds as contiguous ranges, so fractional or extreme dNBR values do not default to unburned.
GAP_FREE_RANGES: ClassRanges = {
    "unburned": (-math.inf, 100),
    "low": (100, 270),
    "moderate_low": (270, 440),
    "moderate_high": (440, 660),
    "high": (660, math.inf),
}

# Added to the denominator so that NBR is 0 when both reflectances are zero.
NBR_EPSILON = 1e-10


def nbr(nir: Column, swir: Column) -> Column:
    """Compute the normalized burn ratio from near- and shortwave-infrared reflectance, clipped to [-1, 1]."""
    ratio = F.coalesce(
        F.try_divide(nir - swir, nir + swir + NBR_EPSILON), F.signum(nir - swir)
    )
    return clip(ratio, -1.0, 1.0)


def severity_code(dnbr: Column, ranges: ClassRanges = STANDARD_RANGES) -> Column:
    """Map dNBR to a severity code. Later ranges take precedence; null and unmatched values map to unburned."""
    unknown_classes = sorted(set(ranges) - set(SEVERITY_CODES))
    if unknown_classes:
        raise ValueError(
            f"Unknown severity classes {unknown_classes}; expected some of {list(SEVERITY_CODES)}."
        )
    code = F.lit(SEVERITY_CODES["unburned"])
    for name, (low, high) in ranges.items():
        code = F.when((dnbr >= low) & (dnbr < high), SEVERITY_CODES[name]).otherwise(
            code
        )
    return code.cast("tinyint")


def severity_class_name(code: Column) -> Column:
    """Return the class name for a severity code."""
    return F.get(F.lit(list(SEVERITY_CODES)), code - min(SEVERITY_CODES.values()))


def is_burned(code: Column) -> Column:
    """Return whether the severity is low or higher."""
    return code >= SEVERITY_CODES["low"]


def is_severe(code: Column) -> Column:
    """Return whether the severity is moderate-high or high."""
    return code >= SEVERITY_CODES["moderate_high"]
