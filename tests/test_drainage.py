import logging

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burnshed.operators.drainage import (
    fill_depressions,
    fill_pits,
    compute_flow_direction,
    resolve_flats,
    route_flow,
)
from burnshed.operators.drainage.seam_graph import (
    UNREACHED,
    SeamGraph,
    find_covering_squares,
)
from burnshed.operators.drainage.tiles import ROW_STRIDE
from tests.brute.grids import Grid
from tests.brute.water import ReferenceHydrology
from tests.helpers import CELL_KEY, assert_frames_equal, make_raster, to_pandas


def make_expected_fill_table(references):
    rows = [
        (fire_id, *cell, ref.elevation[cell], level, level - ref.elevation[cell])
        for fire_id, ref in references.items()
        for cell, level in ref.filled.items()
    ]
    return pd.DataFrame(
        rows, columns=[*CELL_KEY, "elevation", "filled_elevation", "fill_depth"]
    )


def make_expected_flat_table(references):
    rows = [
        (fire_id, *cell, *distances)
        for fire_id, ref in references.items()
        for cell, distances in ref.flats.items()
    ]
    return pd.DataFrame(rows, columns=[*CELL_KEY, "to_low", "from_high", "rise"])


def make_expected_routing_table(references):
    rows = []
    for fire_id, ref in references.items():
        for cell, flow_accum in ref.accumulated(np.ones(ref.grid.values.shape)).items():
            path = ref.path(cell)
            rows.append(
                (
                    fire_id,
                    *cell,
                    ref.direction[cell],
                    *path[-1],
                    len(path) - 1,
                    flow_accum,
                )
            )
    return pd.DataFrame(
        rows,
        columns=[
            *CELL_KEY,
            "flow_dir",
            "outlet_row",
            "outlet_col",
            "path_steps",
            "flow_accum",
        ],
    )


@pytest.fixture(scope="module")
def routed(world):
    return make_expected_routing_table(world.water)


@pytest.fixture(scope="module")
def hard_terrain():
    """Return reference hydrology for edge-case DEMs, keyed by fire ID.

    Includes noise with ties and nodata, a lake, a winding canal and a plain, each spanning many small tiles.
    """
    rng = np.random.default_rng(4)
    lake = np.pad(rng.integers(0, 5, (23, 30)) * 1.0, 1, constant_values=9)
    lake[0, 3], lake[10:13, 8:20] = 6, 8
    canal = np.full((9, 20), 9.0)
    canal[1:-1:2, 1:-1], canal[2:-1:4, -2], canal[4:-1:4, 1], canal[1, 0] = 1, 1, 1, 2
    surfaces = [
        rng.random((41, 37)).astype(np.float32).astype(float),
        np.where(rng.random((30, 33)) < 0.03, np.nan, rng.integers(0, 4, (30, 33))),
        rng.integers(0, 2, (17, 25)) * 1.0,
        lake,
        canal,
        np.zeros((18, 24)),
        np.arange(40.0)[None, :],
        rng.integers(0, 3, (5, 5)) * 1.0,
        np.full((20, 20), np.nan),
    ]
    return {
        fire_id: ReferenceHydrology(
            Grid(values, dx=30.0, dy=(30.0, 40.0, 7.0)[fire_id % 3])
        )
        for fire_id, values in enumerate(surfaces)
    }


def make_hard_terrain_raster(spark, references):
    return make_raster(
        spark, {fire_id: ref.grid for fire_id, ref in references.items()}
    )


@pytest.mark.parametrize("tile_size", [2, 8, 64])
def test_fill_depressions_is_independent_of_tile_size(spark, hard_terrain, tile_size):
    assert_frames_equal(
        fill_depressions(make_hard_terrain_raster(spark, hard_terrain), tile_size),
        make_expected_fill_table(hard_terrain),
        CELL_KEY,
        0,
    )


@pytest.mark.parametrize("tile_size", [8, 64])
def test_resolve_flats_is_independent_of_tile_size(spark, hard_terrain, tile_size):
    assert_frames_equal(
        resolve_flats(make_hard_terrain_raster(spark, hard_terrain), tile_size),
        make_expected_flat_table(hard_terrain),
        CELL_KEY,
        0,
    )


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([0, 0.003, 0.05, 0.55]))
def test_seam_graph_distances_match_cell_level_shortest_paths(seed, obstacle_fraction):
    rng = np.random.default_rng(seed)
    is_flat = rng.random((32, 48)) >= obstacle_fraction
    is_flat[rng.integers(0, 40) :, rng.integers(0, 48)] = False
    cells = np.add.outer(np.arange(32) * ROW_STRIDE, np.arange(48))
    is_boundary = is_flat & np.pad(np.zeros((30, 46), bool), 1, constant_values=True)
    distance = np.where(
        is_boundary & (rng.random(is_flat.shape) < 0.015),
        rng.integers(0, 9, is_flat.shape),
        UNREACHED,
    )
    actual = SeamGraph(
        *find_covering_squares(cells[is_flat]), cells[is_boundary]
    ).distances(distance[is_boundary])
    previous = None
    while not np.array_equal(previous, distance):
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(distance, 1, constant_values=UNREACHED), (3, 3)
        )
        previous = distance
        distance = np.where(
            is_flat, np.minimum(distance, windows.min(axis=(2, 3)) + 1), UNREACHED
        )
    assert actual.tolist() == distance[is_boundary].tolist()


@pytest.fixture
def passes_for(spark, monkeypatch, caplog):
    """Return a function that checks ``resolve_flats`` (tile size 8) against brute force and returns the pass count."""

    def count_passes(surface, region_nodes):
        references = {1: ReferenceHydrology(Grid(surface))}
        monkeypatch.setattr(
            "burnshed.operators.drainage.flats.REGION_NODES", region_nodes
        )
        with caplog.at_level(logging.INFO, "burnshed"):
            assert_frames_equal(
                resolve_flats(make_hard_terrain_raster(spark, references), 8),
                make_expected_flat_table(references),
                CELL_KEY,
                0,
            )
        return next(
            record.args[0] for record in caplog.records if "flats across" in record.msg
        )

    return count_passes


@pytest.mark.parametrize(
    ("region_nodes", "passes"), [(10_000, [1]), (700, range(3, 7))]
)
def test_lake_spanning_16_tiles_takes_one_pass_per_region(
    passes_for, region_nodes, passes
):
    lake = np.pad(np.ones((14, 126)), 1, constant_values=9)
    lake[5, 0], lake[1:12, 40], lake[4:, 87], lake[6:10, 60:70] = 1, 9, 9, 9
    assert passes_for(lake, region_nodes) in passes


def test_regions_grow_after_small_flats_along_64_tile_canal_converge(passes_for):
    surface = np.full((16, 512), 9.0) + np.arange(16)[:, None]
    surface[1, :-1] = 1
    for seam in range(8, 512, 8):
        surface[3:14, seam - 3 : seam + 3] = 2
    assert passes_for(surface, 1_100) <= 4


@pytest.mark.parametrize("tile_size", [9, 64])
def test_flow_paths_and_weights_propagate_across_tiles(spark, hard_terrain, tile_size):
    rng = np.random.default_rng(5)
    weights = {
        fire_id: Grid(
            rng.choice([np.nan, 0, 3], hard_terrain[fire_id].grid.values.shape)
        )
        for fire_id in (0, 3, 4)
    }
    result = to_pandas(
        route_flow(
            make_hard_terrain_raster(spark, hard_terrain),
            make_raster(spark, weights),
            tile_size,
        )
    )
    assert_frames_equal(
        result.drop(columns=["weighted_cells", "weight_sum"]),
        make_expected_routing_table(hard_terrain),
        CELL_KEY,
        0,
    )
    for fire_id, cells in result.set_index(["row_idx", "col_idx"]).groupby("fire_id"):
        values = (
            weights[fire_id].values
            if fire_id in weights
            else hard_terrain[fire_id].grid.values * np.nan
        )
        assert cells.weighted_cells.to_dict() == hard_terrain[fire_id].accumulated(
            ~np.isnan(values)
        )
        assert cells.weight_sum.to_dict() == hard_terrain[fire_id].accumulated(
            np.nan_to_num(values)
        )
        assert cells.query("flow_dir == 0").flow_accum.sum() == len(cells)


def test_fill_depressions_reduces_seam_edges_exceeding_task_limit(
    spark, hard_terrain, monkeypatch
):
    monkeypatch.setattr("burnshed.operators.drainage.depressions.BLOCK_STAGES", 1)
    monkeypatch.setattr("burnshed.operators.drainage.depressions.TASK_EDGES", 1_000)
    assert_frames_equal(
        fill_depressions(make_hard_terrain_raster(spark, hard_terrain), 2),
        make_expected_fill_table(hard_terrain),
        CELL_KEY,
        0,
    )


def test_routes_river_through_lake_across_many_tiles(spark, cluster_sized, monkeypatch):
    monkeypatch.setattr("burnshed.operators.drainage.flats.REGION_NODES", 700)
    rows, cols = np.indices((36, 72))
    valley = 2.0 * abs(rows - 17) + cols
    valley[6:30, 24:48] = 5
    references = {1: ReferenceHydrology(Grid(valley))}
    result = to_pandas(
        route_flow(make_hard_terrain_raster(spark, references), tile_size=6)
    )
    assert_frames_equal(result, make_expected_routing_table(references), CELL_KEY, 0)
    assert result.flow_accum.max() == valley.size


def test_route_flow_handles_all_nodata_tile_boundaries(spark):
    values = np.full((40, 40), np.nan)
    values[2:5, 2:5] = [[5, 5, 5], [5, 1, 5], [5, 4, 5]]
    assert_frames_equal(
        route_flow(make_raster(spark, {1: Grid(values)}), tile_size=16),
        make_expected_routing_table({1: ReferenceHydrology(Grid(values))}),
        CELL_KEY,
        0,
    )


def test_pits_flats_and_ties_on_raw_dem(spark):
    surfaces = {
        "pit": [[5, 5, 5], [5, 1, 4], [5, 5, 5]],
        "level_neighbour": [[5, 5, 5], [5, 1, 1], [5, 5, 5]],
        "beside_a_void": [[5, 5, 5], [5, 1, np.nan], [5, 5, 5]],
        "tie": [[5, 5, 5], [0, 1, 0], [5, 0, 5]],
        "diagonal_is_farther": [[5, 5, 5], [0, 1, 5], [5, 5, -0.25]],
    }
    dem = make_raster(
        spark,
        {
            fire_id: Grid(np.array(values, float))
            for fire_id, values in enumerate(surfaces.values())
        },
    )
    centres = (
        fill_pits(dem)
        .join(compute_flow_direction(dem), CELL_KEY)
        .where("row_idx = 1 AND col_idx = 1")
        .orderBy("fire_id")
    )
    assert dict(
        zip(
            surfaces,
            centres.select(
                "is_pit", "filled_elevation", "flow_dir", "to_col"
            ).collect(),
        )
    ) == {
        "pit": (True, 4, -2, None),
        "level_neighbour": (False, 1, -1, None),
        "beside_a_void": (False, 1, -2, None),
        "tie": (False, 1, 1, 2),
        "diagonal_is_farther": (False, 1, 16, 0),
    }
