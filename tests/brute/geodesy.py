"""Reference map projections using the textbook forward formulas, inverted with Newton's method."""

import numpy as np

EARTH_RADIUS_M = 6378137.0
GEOGRAPHIC_CRS_CODES = ("EPSG:4326", "EPSG:4269")


def project_albers(lon, lat):
    flattening = 1 / 298.257222101
    e = np.sqrt(flattening * (2 - flattening))

    def q(lat_deg):
        s = np.sin(np.radians(lat_deg))
        return (1 - e * e) * (
            s / (1 - (e * s) ** 2) - np.log((1 - e * s) / (1 + e * s)) / (2 * e)
        )

    def m(lat_deg):
        return np.cos(np.radians(lat_deg)) / np.sqrt(
            1 - (e * np.sin(np.radians(lat_deg))) ** 2
        )

    n = (m(29.5) ** 2 - m(45.5) ** 2) / (q(45.5) - q(29.5))
    rho, rho0 = (
        EARTH_RADIUS_M * np.sqrt(m(29.5) ** 2 + n * q(29.5) - n * q(lat_deg)) / n
        for lat_deg in (lat, 23.0)
    )
    theta = n * np.radians(lon + 96)
    return np.array([rho * np.sin(theta), rho0 - rho * np.cos(theta)])


def project_utm(lon, lat, crs):
    zone = int(crs[-2:])
    flattening = 1 / (298.257222101 if crs.startswith("EPSG:269") else 298.257223563)
    e = np.sqrt(flattening * (2 - flattening))
    n = flattening / (2 - flattening)
    # Krueger series coefficients, to fifth order in the third flattening.
    alphas = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630,
        61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880,
        49561 * n**4 / 161280 - 179 * n**5 / 168,
        34729 * n**5 / 80640,
    )
    s = np.sin(np.radians(lat))
    delta_lon = np.radians(lon - (6 * zone - 183))
    t = np.sinh(np.arctanh(s) - e * np.arctanh(e * s))
    z = np.arctan2(t, np.cos(delta_lon)) + 1j * np.arctanh(
        np.sin(delta_lon) / np.sqrt(1 + t * t)
    )
    z = z + sum(alpha * np.sin(2 * j * z) for j, alpha in enumerate(alphas, start=1))
    z = z * 0.9996 * EARTH_RADIUS_M / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    return np.array([500000 + z.imag, 10_000_000 * crs.startswith("EPSG:327") + z.real])


def from_lonlat(lon, lat, crs):
    if crs in GEOGRAPHIC_CRS_CODES:
        return np.array([lon, lat])
    if crs == "EPSG:3857":
        return EARTH_RADIUS_M * np.array(
            [np.radians(lon), np.log(np.tan(np.radians(45 + lat / 2)))]
        )
    return (
        project_albers(lon, lat) if crs == "EPSG:5070" else project_utm(lon, lat, crs)
    )


def to_lonlat(x, y, crs):
    if crs in GEOGRAPHIC_CRS_CODES:
        return x, y
    if crs == "EPSG:3857":
        return (
            np.degrees(x / EARTH_RADIUS_M),
            2 * np.degrees(np.arctan(np.exp(y / EARTH_RADIUS_M))) - 90,
        )
    lon = np.full(
        np.shape(x), -110.0 if crs == "EPSG:5070" else 6.0 * int(crs[-2:]) - 183
    )
    lat = np.full(np.shape(x), 40.0)
    for _ in range(8):
        projected = from_lonlat(lon, lat, crs)
        d_dlon = (from_lonlat(lon + 1e-5, lat, crs) - projected) / 1e-5
        d_dlat = (from_lonlat(lon, lat + 1e-5, crs) - projected) / 1e-5
        residual_x = x - projected[0]
        residual_y = y - projected[1]
        det = d_dlon[0] * d_dlat[1] - d_dlon[1] * d_dlat[0]
        lon = lon + (residual_x * d_dlat[1] - residual_y * d_dlat[0]) / det
        lat = lat + (residual_y * d_dlon[0] - residual_x * d_dlon[1]) / det
    return lon, lat


def transform_coordinates(x, y, source_crs, target_crs):
    x, y = np.asarray(x, float), np.asarray(y, float)
    return (
        np.array([x, y])
        if source_crs == target_crs
        else from_lonlat(*to_lonlat(x, y, source_crs), target_crs)
    )
