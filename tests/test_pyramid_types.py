"""Tests that tiles are assembled using the narrowest lossless data type."""

import pytest

from burnshed.operators.raster import Raster
from burnshed.sinks.rasters import TileFormat, read_tile_cells, write_tile_pyramid
from tests.helpers import make_df


@pytest.mark.parametrize(
    ("stored", "greatest", "carried"),
    [("float32", 2**24, "float"), ("int32", 2**31 - 1, "double")],
)
def test_tiles_use_narrowest_lossless_type(
    spark, tmp_path, monkeypatch, stored, greatest, carried
):
    seen_types, original_tiles = set(), Raster.tiles

    def spy_tiles(raster, **kwargs):
        seen_types.add(
            raster.strips.schema["values"].dataType.elementType.simpleString()
        )
        return original_tiles(raster, **kwargs)

    monkeypatch.setattr(Raster, "tiles", spy_tiles)
    grids_df = make_df(
        spark,
        [(1, "dem", "EPSG:5070", 0.0, 0.0, 10.0, 10.0, 2, 2, None)],
        "raster_grids",
    )
    rows = [(1, 0, 0, float(greatest)), (1, 1, 1, greatest - 2.0)]
    cells_df = make_df(
        spark, rows, "fire_id bigint, row_idx int, col_idx int, value double"
    )
    write_tile_pyramid(
        Raster.from_cells(cells_df, grids_df, "value"),
        str(tmp_path),
        TileFormat(stored, factors=(2,)),
    )
    level_values = [
        sorted(
            row.value for row in read_tile_cells(spark, str(tmp_path), level).collect()
        )
        for level in (1, 2)
    ]
    assert level_values == [
        [greatest - 2, greatest],
        [greatest - 1],
    ] and seen_types == {carried}
