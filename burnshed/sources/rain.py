"""Hourly rain readings in millimetres: ``latitude``, ``longitude``, ``valid_time`` and ``precip_mm_h``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.functions.clock import TimeBound, epoch_day_to_date, within_period
from burnshed.functions.numeric import finite_or_null
from burnshed.sources.tables import Tables

RAIN_VARIABLE = "tp"
READING_KEY = ("latitude", "longitude", "valid_time")
MM_PER_METRE = 1000


class BoundingBox(NamedTuple):
    """A bounding box in degrees. All four bounds are inclusive."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float


class Extent(NamedTuple):
    """A time range and a bounding box. A bound of None is unrestricted."""

    start: TimeBound | None = None
    end: TimeBound | None = None
    box: BoundingBox | None = None

    def covers_readings(self) -> Column:
        """Return a filter for readings within this extent, in a form that supports predicate pushdown."""
        in_period = within_period(F.col("valid_time"), self.start, self.end)
        if self.box is None:
            return in_period
        min_lon, min_lat, max_lon, max_lat = self.box
        return (
            in_period
            & F.col("longitude").between(min_lon, max_lon)
            & F.col("latitude").between(min_lat, max_lat)
        )


def compute_event_extent(points: DataFrame) -> Extent:
    """Return the points' bounding box and date range, from the earliest ``first_day`` to the latest ``last_day``."""
    bbox_aggs = (
        agg_fn(axis) for agg_fn in (F.min, F.max) for axis in ("longitude", "latitude")
    )
    first_day, last_day, *box = points.agg(
        F.min("first_day"), F.max("last_day"), *bbox_aggs
    ).first()
    return (
        Extent(box=BoundingBox(1, 1, 0, 0))
        if first_day is None
        else Extent(
            epoch_day_to_date(first_day), epoch_day_to_date(last_day), BoundingBox(*box)
        )
    )


def read_rain(
    tables: Tables,
    variable: str = RAIN_VARIABLE,
    start: TimeBound | None = None,
    end: TimeBound | None = None,
    box: BoundingBox | None = None,
) -> DataFrame:
    """Read one weather variable, including duplicates. The time and bounding box filters are pushed down."""
    tables.require("rain_hours", [*READING_KEY, variable])
    weather = tables.read(
        "rain_hours",
        f"valid_time timestamp_ntz, latitude double, longitude double, `{variable}` float",
    )
    return convert_to_millimetres(
        weather.where(Extent(start, end, box).covers_readings()), variable
    )


def read_event_rain(
    tables: Tables, points: DataFrame, variable: str = RAIN_VARIABLE
) -> DataFrame:
    """Load the readings within the overall date range and bounding box of the event ``points``."""
    return read_rain(tables, variable).where(
        compute_event_extent(points).covers_readings()
    )


def read_revisions(tables: Tables) -> DataFrame:
    """Read corrections to rain readings, each with its issue time in ``revised_at``."""
    return convert_to_millimetres(tables.read("rain_revisions"))


def convert_to_millimetres(
    weather: DataFrame, variable: str = RAIN_VARIABLE
) -> DataFrame:
    """Replace a variable in metres with ``precip_mm_h``, which is null where the variable is not finite."""
    other_cols = [
        name for name in weather.columns if name not in (*READING_KEY, variable)
    ]
    return weather.select(
        *READING_KEY,
        (finite_or_null(variable) * MM_PER_METRE).alias("precip_mm_h"),
        *other_cols,
    )
