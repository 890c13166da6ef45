"""End-to-end tests for the jobs that turn raw inputs into published outputs."""

import json
import logging
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from burnshed.__main__ import main
from burnshed.model.settings import FEATURES, ForestSettings
from burnshed.plans import features, hazard_map, hazard_run, history, refresh
from burnshed.plans.hazard_run import HEADLINE_COLUMNS
from burnshed.settings import HazardSettings
from burnshed.sources.basins import read_provider_probs
from burnshed.sources.rain import read_revisions
from burnshed.sources.tables import Tables
from burnshed.workspace import get_shared_folder
from tests.brute.grids import Grid
from tests.brute.water import ReferenceHydrology
from tests.brute.world import add_hazard_scores
from tests.helpers import (
    CELL_KEY,
    assert_frames_equal,
    make_cell_table,
    compute_roc_auc,
    to_pandas,
)


def assert_hazard_matches_probabilities(result, world):
    assert result.debris_flow_prob.between(0, 1).all()
    expected = add_hazard_scores(
        world.features().merge(result[["huc_id", "debris_flow_prob"]])
    )
    assert_frames_equal(
        result[list(HEADLINE_COLUMNS)], expected[list(HEADLINE_COLUMNS)], ["huc_id"]
    )


def test_feature_table(spark, data_dir, world, caplog):
    with caplog.at_level(logging.INFO, "burnshed"):
        assert_frames_equal(
            features.basin_feature_table(spark, data_dir), world.features(), ["huc_id"]
        )
    assert f"{world.features().mean_dnbr.count()} have burn" in caplog.text


def test_feature_table_on_equal_area_grids(spark, data_dir, world):
    dems = {
        fire: (
            grid.resampled(30)
            if grid.crs == "EPSG:5070"
            else grid.reprojected("EPSG:5070", 30, bilinear=True)
        )
        for fire, grid in world.grids("dem").items()
    }
    burn_grids = {
        fire: grid.reprojected(
            "EPSG:5070", grid.dx * 111000 if grid.crs == "EPSG:4326" else grid.dx
        )
        for fire, grid in world.grids("dnbr").items()
    }
    result = to_pandas(features.basin_feature_table_metric(spark, data_dir))
    burn_stats = world.burn_stats(burn_grids, world.masks_on(burn_grids))
    terrain_stats = world.terrain_stats(dems, world.masks_on(dems))
    for expected in (burn_stats.drop(columns="valid_cells"), terrain_stats):
        assert_frames_equal(
            result.dropna(subset=expected.columns[2])[expected.columns],
            expected,
            ["huc_id"],
        )

    # Floating-point noise determines flow direction on flat terrain, so give the reference the job's exact elevations.
    warped_dem = features.load_dem(
        Tables(spark, data_dir), HazardSettings(crs="EPSG:5070", dem_cell_size_m=30)
    )
    flow_accum = {
        fire: np.full(grid.values.shape, np.nan) for fire, grid in dems.items()
    }
    for fire, cells in to_pandas(warped_dem.cells()).groupby("fire_id"):
        assert dems[fire].values[cells.row_idx, cells.col_idx] == pytest.approx(
            cells.value.to_numpy()
        )
        dems[fire].values[cells.row_idx, cells.col_idx] = cells.value
        for cell, count in (
            ReferenceHydrology(dems[fire])
            .accumulated(np.ones(flow_accum[fire].shape))
            .items()
        ):
            flow_accum[fire][cell] = count
    expected_max_accum = pd.Series(
        {
            basin.huc_id: pd.Series(flow_accum[basin.fire_id][mask]).max()
            for basin, mask in world.masks_on(dems)
        }
    )
    assert (
        result.set_index("huc_id").max_flow_accum.dropna().to_dict()
        == expected_max_accum.dropna().to_dict()
    )


def test_coverage_audit(spark, data_dir, world):
    cell_counts = {
        (basin.huc_id, layer): (
            mask.sum(),
            np.isfinite(world.grids(layer)[basin.fire_id].values[mask]).sum(),
        )
        for layer in ("dnbr", "dem")
        for basin, mask in world.masks(layer)
    }
    rows = []
    for basin in world.basins:
        burn_counts, dem_counts = (
            cell_counts.get((basin.huc_id, layer), (0, 0)) for layer in ("dnbr", "dem")
        )
        rain_point_count = sum(
            totals.notna().any()
            for totals in world.event_totals(basin, world.rain_series(), 1)
        )
        checks = {
            "unusable_outline": basin.polygons,
            "no_burn": burn_counts[1],
            "no_terrain": dem_counts[1],
            "no_rain": rain_point_count,
            "ok": False,
        }
        rows.append(
            (
                basin.huc_id,
                basin.fire_id,
                *burn_counts,
                *dem_counts,
                rain_point_count,
                next(status for status, passed in checks.items() if not passed),
            )
        )
    result = features.basin_coverage_audit(spark, data_dir)
    assert_frames_equal(result, pd.DataFrame(rows, columns=result.columns), ["huc_id"])


def test_run_with_supplied_probabilities_publishes_all_outputs(
    spark, data_dir, world, tmp_path, cluster_sized
):
    expected = world.supplied_scores()
    assert_frames_equal(
        hazard_run.hazard_run_supplied(spark, data_dir, str(tmp_path)),
        expected[list(HEADLINE_COLUMNS)],
        ["huc_id"],
    )
    csv_df = pd.concat(
        pd.read_csv(file, dtype={"huc_id": str})
        for file in tmp_path.glob("basins_csv/*.csv")
    )
    geoparquet_df = pd.read_parquet(tmp_path / "basins")
    assert_frames_equal(
        csv_df, geoparquet_df.drop(columns=["basin_name", "geometry"]), ["huc_id"]
    )
    assert_frames_equal(csv_df[expected.columns], expected, ["huc_id"])
    assert geoparquet_df.geometry.count() == sum(
        bool(basin.polygons) for basin in world.basins
    )
    assert len(list(tmp_path.glob("reports/html/*.html"))) == expected.fire_id.nunique()
    assert (
        len(pd.read_parquet(tmp_path / "tier_summary"))
        == 4 * expected.fire_id.nunique()
    )


def test_training_run_and_cross_validation(spark, data_dir, world, tmp_path):
    settings = HazardSettings(forest=ForestSettings(trees=30))
    train_result = to_pandas(
        hazard_run.hazard_run_train(spark, data_dir, str(tmp_path), settings)
    )
    assert_hazard_matches_probabilities(train_result, world)
    assert list(train_result.debris_flow) == list(
        train_result.huc_id.isin(world.sql("flow_basins").huc_id)
    )

    summary = hazard_run.hazard_run_cross_validated(
        spark, data_dir, str(tmp_path), settings
    ).first()
    tier_counts = [
        (train_result.risk_tier == tier).sum()
        for tier in ("Critical", "High", "Moderate", "Low")
    ]
    assert summary[:7] == (
        len(train_result),
        train_result.debris_flow.sum(),
        train_result.huc_id.str[:2].nunique(),
        *tier_counts,
    )
    assert all(0 <= metric <= 1 for metric in summary[7:])
    assert_frames_equal(
        pd.read_parquet(tmp_path / "basins")[train_result.columns],
        train_result,
        ["huc_id"],
        0,
    )


def test_run_with_pretrained_model(spark, data_dir, world):
    result = to_pandas(hazard_run.hazard_run_pretrained(spark, data_dir))
    assert_hazard_matches_probabilities(result, world)
    assert (
        compute_roc_auc(
            result.huc_id.isin(world.sql("flow_basins").huc_id), result.debris_flow_prob
        )
        > 0.65
    )


def test_cli_with_labels_and_settings_files(spark, data_dir, world, tmp_path, capsys):
    labels_path = tmp_path / "labels.csv"
    settings_path = tmp_path / "run.toml"
    world.database.execute(f"COPY basin_labels TO '{labels_path}'")
    settings_path.write_text(
        "rain_windows_h = [12, 24]\n[weights]\nslope_p90 = 1.0\n[forest]\ntrees = 10\n"
    )
    main(
        [
            data_dir,
            str(tmp_path / "output"),
            "--labels",
            str(labels_path),
            "--settings",
            str(settings_path),
        ]
    )
    summary = json.loads(capsys.readouterr().out)
    basins = pd.read_parquet(f"{summary['folder']}/basins")
    assert (summary["total_basins"], summary["n_positive"]) == (
        len(world.basins),
        basins.debris_flow.sum(),
    )
    assert "max_accum_12h_mm" in basins and basins.hazard_score.equals(
        basins.norm_slope_p90
    )


def test_cli_saves_and_reloads_model_with_custom_outlines_and_event_window(
    spark, data_dir, world, tmp_path
):
    def to_geojson_feature(basin):
        properties = {"code": basin.huc_id, "fire_id": basin.fire_id}
        return {
            "type": "Feature",
            "properties": properties,
            "geometry": json.loads(basin.geojson) if basin.polygons else None,
        }

    def read_published_csv():
        files = (tmp_path / "output").glob("basins_csv/*.csv")
        return pd.concat(pd.read_csv(file, dtype={"huc_id": str}) for file in files)

    basins = [basin for basin in world.basins if basin.crs == "EPSG:4326"][1:]
    (tmp_path / "own.geojson").write_text(
        json.dumps(
            {
                "type": "FeatureCollection",
                "features": list(map(to_geojson_feature, basins)),
            }
        )
    )
    (tmp_path / "run.toml").write_text(
        "event_start = 2024-01-06\n[forest]\ntrees = 10\n"
    )
    world.database.execute(f"COPY basin_labels TO '{tmp_path}/labels.csv'")
    args = [
        data_dir,
        f"{tmp_path}/output",
        "--geojson",
        f"{tmp_path}/own.geojson",
        "--id-col",
        "code",
    ]
    args += [
        "--settings",
        f"{tmp_path}/run.toml",
        "--event-end",
        "2024-01-15",
        "--event-name",
        "Winter Storm",
    ]
    stage_dirs_before = set(Path(get_shared_folder(spark)).glob("stage-*"))

    main(
        [
            *args,
            "--labels",
            f"{tmp_path}/labels.csv",
            "--save-model",
            f"{tmp_path}/model",
        ]
    )
    train_result = read_published_csv()
    expected = world.rain_stats(
        event_start=date(2024, 1, 6), event_end=date(2024, 1, 15)
    )
    assert_frames_equal(
        train_result[expected.columns],
        expected[expected.huc_id.isin([basin.huc_id for basin in basins])],
        ["huc_id"],
    )
    main([*args, "--model", f"{tmp_path}/model", "--formats", "html"])
    assert_frames_equal(
        read_published_csv(), train_result.drop(columns="debris_flow"), ["huc_id"]
    )
    reports = [file.read_text() for file in tmp_path.glob("output/reports/html/*.html")]
    assert len(reports) == train_result.fire_id.nunique() and all(
        "<h1>Winter Storm</h1>" in report for report in reports
    )
    assert (
        not (tmp_path / "output" / "basins").exists()
        and set(Path(get_shared_folder(spark)).glob("stage-*")) == stage_dirs_before
    )


def test_reloaded_model_produces_identical_scores(spark, data_dir, world):
    result = to_pandas(
        hazard_run.hazard_run_keep_model(
            spark, data_dir, settings=HazardSettings(forest=ForestSettings(20))
        )
    )
    assert_hazard_matches_probabilities(result, world)
    for column, suffix in (
        ("debris_flow_prob", "prob"),
        ("hazard_score", "score"),
        ("risk_tier", "tier"),
    ):
        assert result[column].equals(result[f"reloaded_{suffix}"])
    importances = result.importances[0]
    assert importances.sum() == pytest.approx(1) and set(result.top_feature) == {
        FEATURES[importances.argmax()]
    }


def test_daily_history_matches_full_run_as_of_each_date(
    spark, data_dir, world, tmp_path
):
    daily_scores = []
    static_features = world.supplied_scores()[
        ["huc_id", "debris_flow_prob", "pct_high_severity", "slope_p90"]
    ]
    for day in world.query(
        "SELECT DISTINCT valid_time::DATE AS day FROM rain_hours"
    ).day:
        active_basins = world.query(
            "SELECT huc_id FROM watersheds LEFT JOIN fires USING (fire_id)"
            f" WHERE DATE '{day}' BETWEEN coalesce(event_start, DATE '{day}') AND coalesce(event_end, DATE '{day}')"
        )
        daily_scores.append(
            add_hazard_scores(world.rain_stats(event_end=day).merge(static_features))
            .merge(active_basins)
            .assign(as_of_date=day)
        )
    result = history.hazard_daily_history(spark, data_dir, str(tmp_path))
    assert_frames_equal(
        result, pd.concat(daily_scores)[result.columns], ["huc_id", "as_of_date"]
    )
    assert len(list(tmp_path.glob("history/as_of_date=*"))) == sum(
        len(scores) > 0 for scores in daily_scores
    )


def test_run_rejects_missing_labels_and_unknown_formats(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="needs labels to train on"):
        hazard_run.run_hazard(Tables(spark, data_dir), str(tmp_path))
    with pytest.raises(ValueError, match="Cross-validation needs labels"):
        hazard_run.run_hazard(
            Tables(spark, data_dir),
            str(tmp_path),
            model_path=str(tmp_path),
            validate=True,
        )
    with pytest.raises(ValueError, match="Unknown formats"):
        HazardSettings(formats=["html", "tiff"])


def test_hazard_map(spark, data_dir, world):
    scores = world.supplied_scores().set_index("huc_id").hazard_score.astype(np.float32)
    rasterized = {
        fire: Grid(grid.values * np.nan)
        for fire, grid in world.grids("dem", True).items()
    }
    for basin, mask in world.masks("dem", True):
        rasterized[basin.fire_id].values[mask] = np.fmax(
            rasterized[basin.fire_id].values[mask], scores[basin.huc_id]
        )
    assert_frames_equal(
        hazard_map.hazard_raster_export(spark, data_dir),
        make_cell_table(rasterized, "hazard_score"),
        CELL_KEY,
    )


def test_incremental_refresh_matches_full_run_regardless_of_revision_batching(
    spark, data_dir, world, tmp_path
):
    before = world.supplied_scores()
    after = world.supplied_scores("rain_revision_upsert")
    expected = after.assign(
        previous_score=before.hazard_score,
        previous_tier=before.risk_tier,
        tier_changed=before.risk_tier != after.risk_tier,
    )
    tables = Tables(spark, data_dir)
    store = refresh.HazardStore(spark, str(tmp_path))
    store.build(tables, read_provider_probs(tables))
    store.correct_rain(read_revisions(tables).where("hour(revised_at) < 12"))
    result = refresh.hazard_refresh_revised_rain(spark, data_dir, str(tmp_path))
    assert_frames_equal(result, expected[result.columns], ["huc_id"])

    files_before = set(store.basins.read().inputFiles())
    store.correct_rain(
        read_revisions(tables).selectExpr(
            "* EXCEPT (latitude)", "-latitude AS latitude"
        )
    )
    assert set(store.basins.read().inputFiles()) == files_before
