"""Command-line entry point for the hazard pipeline: ``python -m burnshed --help``."""

from __future__ import annotations

import argparse
import json
import logging
import tomllib
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from burnshed.plans.hazard_run import run_hazard
from burnshed.settings import HazardSettings
from burnshed.sinks.products import FORMATS
from burnshed.sources.basins import read_label_csv, read_provider_probs
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import OutlineFiles

# CLI options that override an input path, mapped to (input name, help text).
_PATH_OPTIONS = {
    "--burn": ("burn_cells", "cells of the burn maps"),
    "--dem": ("dem_cells", "cells of the elevation rasters"),
    "--grids": ("raster_grids", "headers of those cells"),
    "--burn-tiles": (
        "burn_tiles",
        "published tiles of the burn maps, in place of cells and headers",
    ),
    "--dem-tiles": (
        "dem_tiles",
        "published tiles of elevation, in place of cells and headers",
    ),
    "--rain": ("rain_hours", "hourly weather"),
    "--watersheds": ("watersheds", "table of basin outlines"),
    "--fires": ("fires", "names and event windows of the fires"),
    "--supplied-probs": ("supplied_probs", "probabilities from providers"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the hazard pipeline and print its summary as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("burnshed").setLevel(logging.INFO)
    config = tomllib.loads(args.settings.read_text("utf-8")) if args.settings else {}
    overrides = {
        name: getattr(args, name)
        for name in ("event_name", "event_start", "event_end", "formats")
    }
    settings = HazardSettings.from_mapping(
        config | {name: value for name, value in overrides.items() if value is not None}
    )
    outline_paths = {
        name: getattr(args, name) for name in ("geojson", "geojson_lines", "geoparquet")
    }
    outline_files = OutlineFiles(
        **outline_paths, id_col=args.id_col, fire_id=args.fire_id
    )

    spark = (
        SparkSession.builder.appName("burnshed")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    path_overrides = {
        name: path
        for name, _ in _PATH_OPTIONS.values()
        if (path := getattr(args, name))
    }
    tables = Tables(spark, args.data_dir, path_overrides)
    run = run_hazard(
        tables,
        args.output_dir,
        settings,
        outline_files=outline_files if any(outline_paths.values()) else None,
        labels=read_label_csv(spark, args.labels) if args.labels else None,
        model_path=args.model,
        probabilities=(
            read_provider_probs(tables, args.provider) if args.provider else None
        ),
        save_model_to=args.save_model,
        validate=args.validate,
    )
    print(json.dumps({"folder": run.folder, **run.summary.first().asDict()}, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="burnshed", description="Rank burned basins by debris-flow hazard."
    )
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "output_dir", help="folder under which the products are published"
    )
    parser.add_argument(
        "--settings", type=Path, help="TOML file with fields of HazardSettings"
    )
    parser.add_argument(
        "--formats",
        nargs="*",
        choices=FORMATS,
        help="products to write beside the CSV; default: all",
    )

    input_group = parser.add_argument_group("inputs that do not lie in data_dir")
    for option, (name, help_text) in _PATH_OPTIONS.items():
        input_group.add_argument(option, dest=name, metavar="PATH", help=help_text)

    outline_group = parser.add_argument_group(
        "outlines, in place of the table watersheds"
    )
    outline_group.add_argument(
        "--geojson", nargs="+", default=[], help="GeoJSON feature collections"
    )
    outline_group.add_argument(
        "--geojson-lines",
        nargs="+",
        default=[],
        help="files with one GeoJSON feature per line",
    )
    outline_group.add_argument(
        "--geoparquet",
        nargs="+",
        default=[],
        help="GeoParquet data sets, each in one CRS",
    )
    outline_group.add_argument(
        "--id-col",
        default=OutlineFiles.id_col,
        help="their property or column with the basin id",
    )
    outline_group.add_argument(
        "--fire-id", type=int, help="the fire of all these basins, if they name none"
    )

    event_group = parser.add_argument_group("event, in place of each fire's own")
    event_group.add_argument("--event-name", help="name shown in the reports")
    event_group.add_argument(
        "--event-start",
        type=date.fromisoformat,
        help="first day of the rain that counts",
    )
    event_group.add_argument(
        "--event-end", type=date.fromisoformat, help="last day of the rain that counts"
    )

    model_group = parser.add_argument_group("probabilities")
    model_group.add_argument(
        "--labels", help="CSV files of huc_id,debris_flow to train on"
    )
    model_group.add_argument(
        "--save-model", help="folder in which to keep the trained model"
    )
    model_group.add_argument("--model", help="folder of a saved model to score with")
    model_group.add_argument(
        "--provider", help="take this provider's probabilities from supplied_probs"
    )
    model_group.add_argument(
        "--validate",
        action="store_true",
        help="also cross-validate by region; needs --labels",
    )
    return parser


if __name__ == "__main__":
    main()
