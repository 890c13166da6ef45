"""Numeric helpers that represent missing values as null and propagate nulls."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(
        f"if(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), null)"
    )


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip ``value`` to the bounds, preserving nulls. ``least`` and ``greatest`` would replace a null with a bound."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, matching NumPy by scaling first and rounding to an integer."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def round_aggregate(value: Column, decimals: int) -> Column:
    """Round a sum or mean half to even, ignoring floating-point error caused by summation order."""
    scale = 10.0**decimals
    return F.rint(F.round(value * scale, 8)) / scale
