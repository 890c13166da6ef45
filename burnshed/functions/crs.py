"""Coordinate transforms between longitude/latitude, Albers equal-area, UTM and Web Mercator in Spark SQL.

Albers follows Snyder (1987) and UTM uses the Krueger series (Karney 2011). The formulas apply no
datum shift and are accurate to well under 0.01 mm. The CRS can vary per row, so every ``source``
and ``target`` argument accepts either a CRS name or the name of a column containing one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.functions.staging import with_columns_barrier

LONLAT = "EPSG:4326"
NAD83_LONLAT = "EPSG:4269"
ALBERS = "EPSG:5070"
WEB_MERCATOR = "EPSG:3857"
# A UTM code is one of these prefixes plus a two-digit zone. NAD83 covers zones 1 to 23; higher codes are not UTM.
UTM_NORTH = "EPSG:326"
UTM_SOUTH = "EPSG:327"
UTM_NAD83 = "EPSG:269"
SUPPORTED_CRS_PATTERN = r"^EPSG:(4326|4269|5070|3857|32[67](0[1-9]|[1-5][0-9]|60)|269(0[1-9]|1[0-9]|2[0-3]))$"

EQUATOR_RADIUS_M = 6378137.0
GRS80_FLATTENING = 1 / 298.257222101
WGS84_FLATTENING = 1 / 298.257223563

ALBERS_PARALLELS = (29.5, 45.5)
ALBERS_ORIGIN = (-96.0, 23.0)
UTM_SCALE = 0.9996
UTM_FALSE_EASTING_M = 500000.0
UTM_SOUTH_FALSE_NORTHING_M = 10000000.0

# SQL templates for the next x and y. Placeholders: {x}, {y}, {crs} and the UTM zone's central {meridian}.
TransformStep = tuple[str, str]


@dataclass(frozen=True)
class _Projection:
    prefixes: tuple[str, ...]
    forward: tuple[TransformStep, ...]
    inverse: tuple[TransformStep, ...]


_SAMPLE_LATITUDES = np.radians(np.arange(1.0, 86.0))
_HARMONICS = (2, 4, 6, 8, 10)


def _number(value: float) -> str:
    return f"({float(value)!r}D)"


def _fit_sine_coefficients(
    source_lats: np.ndarray, target_lats: np.ndarray
) -> np.ndarray:
    """Fit a sine series to ``target_lats - source_lats``, two latitude types evaluated at ``_SAMPLE_LATITUDES``."""
    return np.linalg.lstsq(
        np.sin(np.outer(source_lats, _HARMONICS)), target_lats - source_lats, rcond=None
    )[0]


def _series_sql(coefficients: Iterable[str], term: str = "sin({k} * {{y}})") -> str:
    return " + ".join(
        f"{coefficient} * {term.format(k=k)}"
        for k, coefficient in zip(_HARMONICS, coefficients)
    )


def _datum_constant_sql(wgs84: float, nad83: float) -> str:
    """Build SQL for a UTM constant. The ellipsoids differ by 0.1 mm, so only the largest terms branch on the datum."""
    if abs(wgs84 - nad83) < 1e-12:
        return _number(wgs84)
    return f"if(startswith({{crs}}, '{UTM_NAD83}'), {_number(nad83)}, {_number(wgs84)})"


def _build_albers_projection(
    parallels: tuple[float, float], origin_lon: float, origin_lat: float
) -> _Projection:
    e2 = GRS80_FLATTENING * (2 - GRS80_FLATTENING)
    e = np.sqrt(e2)

    def authalic_q(latitude: np.ndarray) -> np.ndarray:
        sin_lat = np.sin(latitude)
        return (1 - e2) * (
            sin_lat / (1 - e2 * sin_lat**2) + np.arctanh(e * sin_lat) / e
        )

    parallels_rad = np.radians(parallels)
    q = authalic_q(parallels_rad)
    m_squared = np.cos(parallels_rad) ** 2 / (1 - e2 * np.sin(parallels_rad) ** 2)
    cone_constant = (m_squared[0] - m_squared[1]) / (q[1] - q[0])
    albers_c = m_squared[0] + cone_constant * q[0]
    q_pole = authalic_q(np.pi / 2)
    from_authalic = _series_sql(
        map(
            _number,
            _fit_sine_coefficients(
                np.arcsin(authalic_q(_SAMPLE_LATITUDES) / q_pole), _SAMPLE_LATITUDES
            ),
        )
    )

    n, c, scale, lon0 = map(
        _number, (cone_constant, albers_c, EQUATOR_RADIUS_M / cone_constant, origin_lon)
    )
    rho0 = _number(
        EQUATOR_RADIUS_M
        / cone_constant
        * np.sqrt(albers_c - cone_constant * authalic_q(np.radians(origin_lat)))
    )
    e_sin_lat = f"{_number(e)} * {{y}}"
    q_sql = f"{_number(1 - e2)} * ({{y}} / (1 - pow({e_sin_lat}, 2)) + atanh({e_sin_lat}) / {_number(e)})"
    return _Projection(
        (ALBERS,),
        forward=(
            (f"{n} * radians({{x}} - {lon0})", "sin(radians({y}))"),
            ("{x}", f"{scale} * sqrt({c} - {n} * {q_sql})"),
            ("{y} * sin({x})", f"{rho0} - {{y}} * cos({{x}})"),
        ),
        inverse=(
            (
                f"atan2({{x}}, {rho0} - {{y}})",
                f"asin(({c} - pow(hypot({{x}}, {rho0} - {{y}}) / {scale}, 2)) / {_number(cone_constant * q_pole)})",
            ),
            (f"degrees({{x}} / {n}) + {lon0}", f"degrees({{y}} + {from_authalic})"),
        ),
    )


def _compute_ellipsoid_params(flattening: float) -> dict[str, np.ndarray]:
    """Return geodetic, conformal and rectifying latitudes at ``_SAMPLE_LATITUDES``, and the rectifying ``radius``."""
    e2 = flattening * (2 - flattening)
    e = np.sqrt(e2)
    nodes, weights = np.polynomial.legendre.leggauss(24)

    def meridian_arc(latitude: np.ndarray) -> np.ndarray:
        quadrature_lats = np.multiply.outer(latitude, (nodes + 1) / 2)
        return (
            (1 - e2)
            * latitude
            / 2
            * ((1 - e2 * np.sin(quadrature_lats) ** 2) ** -1.5 @ weights)
        )

    mean_radius = meridian_arc(np.pi / 2) / (np.pi / 2)
    rectifying = meridian_arc(_SAMPLE_LATITUDES) / mean_radius
    conformal = np.arctan(
        np.sinh(
            np.arcsinh(np.tan(_SAMPLE_LATITUDES))
            - e * np.arctanh(e * np.sin(_SAMPLE_LATITUDES))
        )
    )
    radius = EQUATOR_RADIUS_M * mean_radius
    return {
        "geodetic": _SAMPLE_LATITUDES,
        "conformal": conformal,
        "rectifying": rectifying,
        "radius": radius,
    }


def _build_utm_projection() -> _Projection:
    datums = _compute_ellipsoid_params(WGS84_FLATTENING), _compute_ellipsoid_params(
        GRS80_FLATTENING
    )

    def build_series(source_type: str, target_type: str, *term: str) -> str:
        return _series_sql(
            map(
                _datum_constant_sql,
                *(
                    _fit_sine_coefficients(datum[source_type], datum[target_type])
                    for datum in datums
                ),
            ),
            *term,
        )

    scale = _datum_constant_sql(*(UTM_SCALE * datum["radius"] for datum in datums))
    false_easting = _number(UTM_FALSE_EASTING_M)
    false_northing = f"if(startswith({{crs}}, '{UTM_SOUTH}'), {_number(UTM_SOUTH_FALSE_NORTHING_M)}, 0D)"
    east_term = "cos({k} * {{y}}) * sinh({k} * {{x}})"
    north_term = "sin({k} * {{y}}) * cosh({k} * {{x}})"
    return _Projection(
        (UTM_NORTH, UTM_SOUTH, UTM_NAD83),
        forward=(
            ("radians({x} - {meridian})", "radians({y})"),
            ("{x}", f"{{y}} + {build_series('geodetic', 'conformal')}"),
            ("atanh(cos({y}) * sin({x}))", "atan2(tan({y}), cos({x}))"),
            (
                f"{false_easting} + {scale} * ({{x}} + {build_series('conformal', 'rectifying', east_term)})",
                f"{false_northing} + {scale} * ({{y}} + {build_series('conformal', 'rectifying', north_term)})",
            ),
        ),
        inverse=(
            (
                f"({{x}} - {false_easting}) / {scale}",
                f"({{y}} - {false_northing}) / {scale}",
            ),
            (
                f"{{x}} + {build_series('rectifying', 'conformal', east_term)}",
                f"{{y}} + {build_series('rectifying', 'conformal', north_term)}",
            ),
            ("atan2(sinh({x}), cos({y}))", "asin(sin({y}) / cosh({x}))"),
            (
                "degrees({x}) + {meridian}",
                f"degrees({{y}} + {build_series('conformal', 'geodetic')})",
            ),
        ),
    )


def _build_web_mercator_projection() -> _Projection:
    radius = _number(EQUATOR_RADIUS_M)
    return _Projection(
        (WEB_MERCATOR,),
        forward=(
            (f"{radius} * radians({{x}})", f"{radius} * atanh(sin(radians({{y}})))"),
        ),
        inverse=(
            (f"degrees({{x}} / {radius})", f"degrees(atan(sinh({{y}} / {radius})))"),
        ),
    )


_PROJECTIONS = (
    _build_albers_projection(ALBERS_PARALLELS, *ALBERS_ORIGIN),
    _build_utm_projection(),
    _build_web_mercator_projection(),
)


def normalize_crs(crs: Column, default: Column) -> Column:
    """Fill null ``crs`` values with ``default`` and map ``NAD83_LONLAT`` to ``LONLAT``. An unsupported CRS raises."""
    unsupported_error = F.raise_error(F.concat(F.lit("Unsupported CRS: "), crs))
    normalized = (
        F.when(crs.isNull(), default)
        .when(crs == NAD83_LONLAT, LONLAT)
        .when(crs.rlike(SUPPORTED_CRS_PATTERN), crs)
    )
    return normalized.otherwise(unsupported_error)


def normalize_crs_name(crs: str) -> str:
    """Validate and normalize a single CRS name, as :func:`normalize_crs` does for a column."""
    if not re.match(SUPPORTED_CRS_PATTERN, crs):
        raise ValueError(f"Unsupported CRS: {crs}")
    return LONLAT if crs == NAD83_LONLAT else crs


def crs_sql(crs: str) -> str:
    """Return a SQL literal for a CRS name, or a column name unchanged."""
    return f"'{normalize_crs_name(crs)}'" if _is_crs_name(crs) else crs


def utm_zone(longitude: Column) -> Column:
    """Return the UTM zone number for a longitude."""
    return (F.floor((longitude + 180) / 6) + 1).try_cast("int")


def utm_crs(zone: Column, prefix: str = UTM_NORTH) -> Column:
    """Return the CRS name for a UTM zone, defaulting to WGS 84 in the northern hemisphere."""
    return F.concat(F.lit(prefix), F.lpad(zone.cast("string"), 2, "0"))


def reproject_points_sql(
    points_sql: str, source: str, target: str, depth: int = 1
) -> str:
    """Build SQL to reproject ``points_sql``, an array of ``struct<x, y>`` points nested ``depth`` levels deep."""

    def build_transform_sql(array_sql: str, crs: str, direction: str) -> str:
        when_clauses = ""
        for condition, steps in _get_projection_branches(crs, direction):
            transformed_sql = array_sql
            for step in steps:
                x, y = _render_step_sql(step, "p.x", "p.y", crs)
                transformed_sql = f"transform({transformed_sql}, p -> named_struct('x', {x}, 'y', {y}))"
            when_clauses += f"WHEN {condition} THEN {transformed_sql} "
        return (
            f"CASE {when_clauses} ELSE {array_sql} END" if when_clauses else array_sql
        )

    def reproject_nested(array_sql: str, depth: int) -> str:
        if depth > 1:
            return f"transform({array_sql}, part{depth} -> {reproject_nested(f'part{depth}', depth - 1)})"
        lonlat_sql = f"transform(array({array_sql}), given -> {build_transform_sql('given', source, 'inverse')})"
        return f"transform({lonlat_sql}, lonlat -> {build_transform_sql('lonlat', target, 'forward')})[0]"

    return f"if({crs_sql(source)} = {crs_sql(target)}, {points_sql}, {reproject_nested(points_sql, depth)})"


def reproject_coordinates(
    df: DataFrame,
    x: Column,
    y: Column,
    source: str,
    target: str,
    into: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Reproject ``(x, y)`` to the target CRS as the two ``into`` columns, staying within whole-stage codegen."""
    df = df.withColumns(
        {"_x": x, "_y": y, "_moves": F.expr(f"{crs_sql(source)} != {crs_sql(target)}")}
    )
    for crs, direction in ((source, "inverse"), (target, "forward")):
        branches = _get_projection_branches(crs, direction)
        if branches:
            df = with_columns_barrier(df, _x="_x", _y="_y")
        for steps in zip_longest(*(steps for _, steps in branches)):
            next_x = next_y = "CASE "
            for (condition, _), step in zip(branches, steps):
                if step:
                    step_x, step_y = _render_step_sql(step, "_x", "_y", crs)
                    next_x += f"WHEN _moves AND {condition} THEN {step_x} "
                    next_y += f"WHEN _moves AND {condition} THEN {step_y} "
            df = df.withColumns(
                {
                    "_x": F.expr(f"{next_x} ELSE _x END"),
                    "_y": F.expr(f"{next_y} ELSE _y END"),
                }
            )
    return with_columns_barrier(df, **dict(zip(into, ("_x", "_y")))).drop(
        "_x", "_y", "_moves"
    )


def _is_crs_name(crs: str) -> bool:
    return ":" in crs


def _get_projection_branches(
    crs: str, direction: str
) -> list[tuple[str, tuple[TransformStep, ...]]]:
    """Return the SQL condition and transform steps for each projection that ``crs`` could match."""

    def build_condition(projection: _Projection) -> str:
        return " OR ".join(
            f"startswith({crs_sql(crs)}, '{prefix}')" for prefix in projection.prefixes
        )

    return [
        (f"({build_condition(projection)})", getattr(projection, direction))
        for projection in _PROJECTIONS
        if not _is_crs_name(crs) or crs.startswith(projection.prefixes)
    ]


def _render_step_sql(step: TransformStep, x: str, y: str, crs: str) -> list[str]:
    meridian = f"(try_cast(right({crs_sql(crs)}, 2) AS INT) * 6 - 183)"
    return [
        template.format(x=x, y=y, crs=crs_sql(crs), meridian=meridian)
        for template in step
    ]
