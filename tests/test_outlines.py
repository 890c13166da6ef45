import json
import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from burnshed.operators.cover import rasterize_basins, explode_spans
from burnshed.plans import watersheds
from burnshed.plans.features import load_outlines
from burnshed.settings import HazardSettings
from burnshed.sources.geojson import read_collection_members
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import (
    OutlineFiles,
    parse_outlines,
    read_geojson_outlines,
    read_outlines,
)
from tests.brute.geodesy import transform_coordinates
from tests.brute.grids import Grid
from tests.helpers import (
    make_arrow_table,
    assert_frames_equal,
    box,
    write_input_file,
    make_df,
    geojson,
    make_header_row,
    make_outlines,
    to_pandas,
)

RING = "[[0,0],[1,0],[1,1],[0,0]]"


def make_polygon_geojson(rings):
    return f'{{"type":"Polygon","coordinates":{rings}}}'


# Synthetic GeoJSON strings, most of them deliberately invalid, mapped to the expected problem code.
GEOJSON_CASES = {
    make_polygon_geojson(f"[{RING}]"): None,
    f' {{ "bbox": [0,0,1,1], "coordinates" :\n[[{RING}],[{RING},{RING}]], "type": "MultiPolygon" }}\n': None,
    make_polygon_geojson("[[[0,0],[1e0,0],[1.0,1],[-0.0,0.0]]]"): None,
    None: "no_outline",
    "": "malformed_json",
    "17": "malformed_json",
    make_polygon_geojson(f"[{RING}]")[:-1]: "malformed_json",
    make_polygon_geojson(f"[{RING}]")[:-9]: "malformed_json",
    make_polygon_geojson(f"[{RING}]") + " x": "malformed_json",
    make_polygon_geojson(f"[{RING}]") + "]": "malformed_json",
    make_polygon_geojson(f"[{RING}]") + "}": "malformed_json",
    make_polygon_geojson(f"[{RING}]") * 2: "malformed_json",
    make_polygon_geojson(f"[{RING},]"): "malformed_json",
    make_polygon_geojson(f"[{RING}]").replace('"', "'"): "malformed_json",
    make_polygon_geojson("[[[0,0],[NaN,0],[1,1],[0,0]]]"): "malformed_json",
    f"[{make_polygon_geojson(f'[{RING}]')}]": "malformed_json",
    "null": "not_a_polygon",
    '{"type":"Point","coordinates":[0,0]}': "not_a_polygon",
    make_polygon_geojson(f"[{RING}]").replace(
        "Polygon", "MultiLineString"
    ): "not_a_polygon",
    make_polygon_geojson(f"[{RING}]").replace("Polygon", "polygon"): "not_a_polygon",
    '{"type":"Polygon"}': "bad_coordinates",
    make_polygon_geojson(RING): "bad_coordinates",
    make_polygon_geojson(f"[[{RING}]]"): "bad_coordinates",
    make_polygon_geojson(f'"[{RING}]"'): "bad_coordinates",
    make_polygon_geojson(f"[{RING},null]"): "bad_coordinates",
    make_polygon_geojson(f'[{RING},"x"]'): "bad_coordinates",
    make_polygon_geojson('[[[0,0],["1",0],[1,1],[0,0]]]'): "bad_coordinates",
    make_polygon_geojson("[[[0,0],[true,0],[1,1],[0,0]]]"): "bad_coordinates",
    make_polygon_geojson("[[[0,0],[null,0],[1,1],[0,0]]]"): "bad_coordinates",
    make_polygon_geojson("[[[0,0],[1e999,0],[1,1],[0,0]]]"): "bad_coordinates",
    make_polygon_geojson("[[[0,0,5],[1,0,5],[1,1,5],[0,0,5]]]"): "bad_coordinates",
    make_polygon_geojson("[[[0,0],[],[1,1],[0,0]]]"): "bad_coordinates",
    make_polygon_geojson("[]"): "empty_list",
    '{"type":"MultiPolygon","coordinates":[]}': "empty_list",
    f'{{"type":"MultiPolygon","coordinates":[[{RING}],[]]}}': "empty_list",
    make_polygon_geojson(f"[{RING},[]]"): "short_ring",
    make_polygon_geojson("[[[0,0],[1,1],[0,0]]]"): "short_ring",
    make_polygon_geojson("[[[0,0],[1,0],[1,1],[0,1]]]"): "open_ring",
}

UNIT_GRID = Grid(np.zeros((8, 8)), "EPSG:5070", 0.0, 8.0, 1.0, 1.0)


def get_covered_cells(spark, shapes, grid=UNIT_GRID):
    spans_df = rasterize_basins(
        make_outlines(spark, shapes),
        make_df(spark, [make_header_row(1, "dem", grid)], "raster_grids"),
    )
    cells_by_basin = {name: [] for name in shapes}
    for cell in explode_spans(spans_df).collect():
        cells_by_basin[cell.huc_id].append((cell.row_idx, cell.col_idx))
    return {name: sorted(cells) for name, cells in cells_by_basin.items()}


def test_invalid_outlines_are_flagged_with_problem_code(spark):
    rows = [(repr(text), 1, None, None, text) for text in GEOJSON_CASES] + [
        ("state_plane", 1, None, "EPSG:26945", make_polygon_geojson(f"[{RING}]"))
    ]
    parsed = parse_outlines(make_df(spark, rows, "watersheds")).collect()
    assert {row.huc_id: row.problem for row in parsed} == {
        "state_plane": "unsupported_crs",
        **{repr(text): problem for text, problem in GEOJSON_CASES.items()},
    }
    assert all((row.geometry is None) == (row.problem is not None) for row in parsed)


def test_read_outlines_warns_on_invalid_outlines_and_requires_id_column(
    spark, tmp_path, caplog
):
    write_input_file(
        tmp_path / "good",
        "watersheds",
        [
            ("01", 1, None, None, None),
            ("02", 1, None, None, geojson([box(0, 0, 1, 1)])),
        ],
    )
    with caplog.at_level(logging.WARNING):
        assert read_outlines(Tables(spark, str(tmp_path / "good"))).count() == 2
    assert "1 of 2 basins" in caplog.text
    write_input_file(
        tmp_path / "bad", "watersheds", make_arrow_table([("01",)], "code string")
    )
    with pytest.raises(KeyError, match="huc_id.*code"):
        read_outlines(Tables(spark, str(tmp_path / "bad")))


def test_load_outlines_rejects_unsupported_crs(spark, tmp_path):
    write_input_file(
        tmp_path,
        "watersheds",
        [("01", 1, None, "EPSG:26945", geojson([box(0, 0, 1, 1)]))],
    )
    with pytest.raises(ValueError, match="Unsupported CRS: EPSG:26945"):
        load_outlines(Tables(spark, str(tmp_path)), HazardSettings())


@pytest.mark.parametrize("split_bytes", [61, 1 << 20])
def test_collection_features_are_parsed_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    # Synthetic names that resemble the surrounding JSON syntax.
    names = ['"}, {"type": "Feature"', "\\" * 70, '\\"{' * 25, "{{é😀", "x" * 200]
    features = [
        {
            "properties": {"name": name},
            "geometry": {"type": "Polygon"},
            "type": "Feature",
        }
        for name in names
    ]
    collection = {"name": "{", "features": features, "bbox": [0, 0, 1, 1]}
    (tmp_path / "all basins 100%.geojson").write_text(
        json.dumps(collection, ensure_ascii=False), "utf-8"
    )
    members = read_collection_members(spark, str(tmp_path), split_bytes).collect()
    assert (
        sorted((json.loads(row.json) for row in members), key=features.index)
        == features
    )


def test_compressed_collections_match_uncompressed(spark, tmp_path):
    features = [
        {"type": "Feature", "properties": {"huc12": f"{i:012d}"}} for i in range(300)
    ]
    file_names = [
        f"all basins.geojson{suffix}" for suffix in ("", ".gz", ".bz2", ".zst")
    ]
    for name in file_names:
        with pa.output_stream(tmp_path / name) as file:
            file.write(json.dumps({"features": features}).encode())
    members = to_pandas(read_collection_members(spark, str(tmp_path), 5_000))
    features_by_file = {
        file.rpartition("%20")[2]: sorted(rows.json)
        for file, rows in members.groupby("file")
    }
    assert features_by_file == {
        name.removeprefix("all "): list(map(json.dumps, features))
        for name in file_names
    }

    (tmp_path / "cut.geojson.gz").write_bytes(
        (tmp_path / file_names[1]).read_bytes()[:-40]
    )
    with pytest.raises(PySparkException, match="Truncated"):
        read_collection_members(spark, str(tmp_path / "cut.geojson.gz"))


def test_reads_declared_crs_and_rejects_truncated_collection(spark, tmp_path):
    feature = {
        "type": "Feature",
        "properties": {"huc12": "01"},
        "geometry": json.loads(geojson([box(0, 0, 1, 1)])),
    }
    for i, crs_name in enumerate(
        ("urn:ogc:def:crs:EPSG::26911", "EPSG:3857", "urn:ogc:def:crs:OGC:1.3:CRS84")
    ):
        text = json.dumps(
            {
                "features": [feature],
                "crs": {"type": "name", "properties": {"name": crs_name}},
            }
        )
        (tmp_path / f"{i}.geojson").write_text(text)
    outlines = read_geojson_outlines(spark, str(tmp_path), fire_id=1).collect()
    assert sorted(row.outline_crs for row in outlines) == [
        "EPSG:26911",
        "EPSG:3857",
        "EPSG:4326",
    ]
    (tmp_path / "cut.geojson").write_text(text[:60])
    with pytest.raises(ValueError, match="cut.geojson is not a complete"):
        read_geojson_outlines(spark, str(tmp_path), fire_id=1)


def test_reads_feature_collection_files(spark, tmp_path):
    features = [
        {
            "type": "Feature",
            "properties": {"huc12": "012", "name": "Dry Creek"},
            "geometry": json.loads(geojson([box(0.1, 0, 1, 1)])),
        },
        {"type": "Feature", "properties": {"huc12": "013"}, "geometry": None},
    ]
    (tmp_path / "basins.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    valid_row, empty_row = (
        read_geojson_outlines(spark, str(tmp_path), fire_id=7)
        .orderBy("huc_id")
        .collect()
    )
    assert (
        valid_row.huc_id,
        valid_row.fire_id,
        valid_row.basin_name,
        valid_row.geometry[0][0][0],
    ) == (
        "012",
        7,
        "Dry Creek",
        (0.1, 0.0),
    )
    assert empty_row.problem == "no_outline"
    with pytest.raises(Exception, match="lacks code.*huc12"):
        read_geojson_outlines(spark, str(tmp_path), fire_id=7, id_col="code").collect()


def test_geojson_lines_read_in_splits_match_feature_collection(spark, tmp_path):
    shapes = [
        None,
        *(json.loads(geojson([box(0, 0, 1 + i / 100, 1)])) for i in range(200)),
    ]
    features = [
        {
            "type": "Feature",
            "properties": {"huc12": f"{i:04d}", "fire_id": i % 3},
            "geometry": shape,
        }
        for i, shape in enumerate(shapes)
    ]
    lines_path = tmp_path / "basins.geojsonl"
    collection_path = tmp_path / "basins.geojson"
    lines_path.write_text("\n".join(map(json.dumps, features)))
    collection_path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features})
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    outlines = (
        OutlineFiles(geojson_lines=[str(lines_path)])
        .read(session)
        .orderBy("huc_id")
        .collect()
    )
    assert (
        outlines
        == OutlineFiles(geojson=[str(collection_path)])
        .read(spark)
        .orderBy("huc_id")
        .collect()
    )
    assert [row.problem for row in outlines] == ["no_outline", *[None] * 200]


def test_cell_coverage_requires_positive_overlap_area(spark):
    covered_cells = get_covered_cells(
        spark,
        {
            "on_grid_lines": [[box(1, 6, 3, 7)]],
            "speck": [[box(4.1, 4.1, 4.1001, 4.1001)]],
            "sliver_over_a_line": [[box(1, 6, 2 + 1e-12, 7)]],
            "through_corners": [[[[0, 8], [2, 6], [0, 6], [0, 8]]]],
            "with_hole": [[box(0, 5, 3, 8), box(1, 6, 2, 7)]],
            "hole_along_the_shell": [
                [box(0.5, 7.25, 3.5, 7.75), box(1, 7.25, 3, 7.75)]
            ],
            "overlapping_parts": [[box(0, 7, 2, 8)], [box(1, 7, 3, 8)]],
            "with_spike": [[[[0, 7], [1, 7], [5.5, 2.5], [1, 7], [1, 8], [0, 7]]]],
            "without_area": [[[[0.5, 0.5], [3.5, 1.5], [6.5, 2.5], [0.5, 0.5]]]],
            "overhanging": [[box(-5, 7.5, 0.5, 20)]],
            "off_the_grid": [[box(8, 0, 1e12, 8)]],
        },
    )
    assert covered_cells == {
        "on_grid_lines": [(1, 1), (1, 2)],
        "speck": [(3, 4)],
        "sliver_over_a_line": [(1, 1), (1, 2)],
        "through_corners": [(0, 0), (1, 0), (1, 1)],
        "with_hole": [
            (row, col) for row in range(3) for col in range(3) if (row, col) != (1, 1)
        ],
        "hole_along_the_shell": [(0, 0), (0, 3)],
        "overlapping_parts": [(0, 0), (0, 1), (0, 2)],
        "with_spike": [(0, 0)],
        "without_area": [],
        "overhanging": [(0, 0)],
        "off_the_grid": [],
    }


@pytest.mark.parametrize(
    "grid",
    [UNIT_GRID, Grid(np.zeros((11, 7)), "EPSG:5070", -0.5, 8.25, 1.25, 0.75)],
    ids=["unit", "oblong"],
)
def test_random_self_intersecting_lattice_polygons_match_exact_reference(
    spark, cluster_sized, grid
):
    rng = np.random.default_rng(3)

    def make_random_ring():
        points = (rng.integers(-2, 20, (rng.integers(3, 7), 2)) / 2).tolist()
        return [*points, points[0]]

    shapes = {
        str(i): [
            [make_random_ring() for _ in range(rng.integers(1, 3))]
            for _ in range(rng.integers(1, 3))
        ]
        for i in range(400)
    }
    expected = {
        name: list(zip(*np.nonzero(grid.touched(shape, grid.crs))))
        for name, shape in shapes.items()
    }
    assert get_covered_cells(spark, shapes, grid) == expected


def test_tall_outline_is_rasterized_across_partitions(spark, cluster_sized):
    num_rows = 5_000
    grid = Grid(np.zeros((num_rows, 4)), "EPSG:5070", 0.0, float(num_rows), 1.0, 1.0)
    outline_df = make_outlines(spark, {"tall": [[box(0.5, 0.5, 2.5, num_rows - 0.5)]]})
    spans_df = rasterize_basins(
        outline_df, make_df(spark, [make_header_row(1, "dem", grid)], "raster_grids")
    )
    result = to_pandas(
        spans_df.selectExpr(
            "row_idx", "first_col", "last_col", "spark_partition_id() AS task"
        )
    )
    cells_per_row = (
        (result.last_col - result.first_col + 1).groupby(result.row_idx).sum()
    )
    assert cells_per_row.to_dict() == dict.fromkeys(range(num_rows), 3)
    assert result.task.value_counts().max() < len(result) / 3


def test_basin_cell_cover_matches_reference(spark, data_dir, world):
    rows = [
        (basin.huc_id, layer, row, col, basin.fire_id)
        for layer in ("dem", "dnbr")
        for basin, mask in world.masks(layer)
        for row, col in np.argwhere(mask)
    ]
    expected = pd.DataFrame(
        rows, columns=["huc_id", "layer", "row_idx", "col_idx", "fire_id"]
    )
    assert_frames_equal(
        watersheds.basin_cell_cover(spark, data_dir),
        expected,
        ["huc_id", "layer", "row_idx", "col_idx"],
    )


def test_ingest_summarizes_every_basin_and_quarantines_invalid_outlines(
    spark, data_dir, world, tmp_path
):
    rows = []
    for basin in world.basins:
        rings = [ring for polygon in basin.polygons for ring in polygon]
        stats = [np.nan] * 7
        if rings:
            points = transform_coordinates(
                *np.concatenate(rings).T, basin.crs, "EPSG:4326"
            )
            stats = (
                len(basin.polygons),
                len(rings),
                points.shape[1],
                *points.min(axis=1),
                *points.max(axis=1),
            )
        rows.append(
            (basin.huc_id, basin.fire_id, basin.basin_name, bool(rings), *stats)
        )
    result = watersheds.watershed_ingest(spark, data_dir, str(tmp_path))
    assert_frames_equal(
        result, pd.DataFrame(rows, columns=result.columns), ["huc_id"], 1e-12
    )
    rejected = pd.read_parquet(tmp_path / "rejected").dropna(subset="problem")
    assert set(rejected.huc_id) == {
        basin.huc_id for basin in world.basins if not basin.polygons
    }


def test_every_vertex_is_reprojected(spark, data_dir, world):
    rows = []
    for basin in world.basins:
        for polygon_idx, polygon in enumerate(basin.polygons):
            zone = (
                int(
                    (
                        transform_coordinates(
                            *basin.polygons[0][0][0], basin.crs, "EPSG:4326"
                        )[0]
                        + 180
                    )
                    // 6
                )
                + 1
            )
            for ring_idx, ring in enumerate(polygon):
                reprojected_rings = (
                    transform_coordinates(*np.transpose(ring), basin.crs, crs).T
                    for crs in ("EPSG:4326", "EPSG:5070", f"EPSG:326{zone:02d}")
                )
                for point_idx, (lon_lat, albers, utm) in enumerate(
                    zip(*reprojected_rings)
                ):
                    rows.append(
                        (
                            basin.huc_id,
                            polygon_idx,
                            ring_idx,
                            point_idx,
                            *lon_lat,
                            *albers,
                            zone,
                            *utm,
                        )
                    )
    result = to_pandas(watersheds.watershed_reproject(spark, data_dir))
    assert_frames_equal(
        result,
        pd.DataFrame(rows, columns=result.columns),
        list(result.columns[:4]),
        1e-12,
    )
