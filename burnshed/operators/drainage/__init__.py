"""Hydrological conditioning and flow routing on elevation rasters.

Pits and raw flow directions depend only on a cell's eight neighbours and use plain Spark SQL.
Depressions, flats and flow paths can span a whole raster. For those, each tile is processed
independently, and Spark resolves cross-tile dependencies using only the cells along the tile seams.
A raster that fits in one tile has no seams and takes a single pass.
"""

from burnshed.operators.drainage.depressions import fill_depressions
from burnshed.operators.drainage.flats import resolve_flats
from burnshed.operators.drainage.neighbours import fill_pits, compute_flow_direction
from burnshed.operators.drainage.network import (
    compute_basin_flow_stats,
    extract_channel_network,
    compute_upstream_burn_share,
)
from burnshed.operators.drainage.routing import route_flow

__all__ = [
    "route_flow",
]
