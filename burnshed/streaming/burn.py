"""Streaming jobs for incoming burn maps and imagery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnshed.functions.grid import cell_area_km2
from burnshed.operators.burn import (
    BANDS,
    compute_burn_moments,
    burn_stats,
    align_cells_to_base_grid,
    classified_cells,
    merge_burn_moments,
)
from burnshed.operators.cover import rasterize_basins
from burnshed.operators.partitioning import broadcast_if_small
from burnshed.operators.raster import valid_value_sql
from burnshed.sinks.keyed_table import KeyedTable
from burnshed.sources.rasters import read_grids
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import read_outlines
from burnshed.streaming.blocks import (
    BLOCK_KEY,
    BLOCK_SIZE,
    blocks_to_tiles,
    emit_completed_blocks,
)
from burnshed.streaming.runner import StreamSettings, run_stateful_update, run_stream
from burnshed.workspace import make_unique_path, materialize


def stream_burn_basin_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally update each basin's burn statistics as the blocks of its burn map arrive.

    Cells are deduplicated in the state store. Each micro-batch aggregates its new cells by basin and block, and merges
    the resulting moments into the basin's stored moments, so earlier cells are never reread.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "burn-stream")
    spans = _split_spans_by_block(read_outlines(tables), read_grids(tables, "dnbr"))
    stats = KeyedTable.bucketed(
        spark, f"{output_dir}/stats", ["huc_id"], stream.buckets
    )

    def process_batch(blocks: DataFrame) -> None:
        cells = blocks_to_tiles(blocks).positions_in(
            _filter_spans_to_blocks(spans, blocks).drop("tile_row", "tile_col")
        )
        cells = cells.withColumn(
            "dnbr", F.expr(f"double({valid_value_sql('dnbr[slot]')})")
        )
        block_moments = compute_burn_moments(cells, ["huc_id", *BLOCK_KEY, "batch"])
        stats.merge(
            merge_burn_moments(block_moments, F.max("batch").alias("batch")),
            _merge_moments_idempotently,
        )

    cell_stream = tables.stream("burn_cells", stream.files_per_batch).selectExpr(
        "*", "'dnbr' AS layer", "dnbr AS value"
    )
    changes = emit_completed_blocks(cell_stream, ["dnbr"])
    return burn_stats(
        run_stateful_update(stats, changes, "append", process_batch, output_dir, stream)
    )


def stream_band_dnbr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append each cell's dNBR and severity class to a stored table once all four of its bands have arrived.

    Bands are buffered in the state store, and the file sink writes each batch exactly once without reading the table.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "band-stream")
    tiles = tables.stream("band_tiles", stream.files_per_batch)
    aligned_cells = align_cells_to_base_grid(tiles, read_grids(tables, *BANDS), BANDS)
    positions = blocks_to_tiles(emit_completed_blocks(aligned_cells, BANDS)).positions()
    bands = positions.withColumns(
        {band: F.expr(f"nanvl(double({band}[slot]), null)") for band in BANDS}
    )
    cells = classified_cells(bands.dropna(subset=BANDS))
    run_stream(
        spark,
        cells.writeStream.format("parquet").option("path", f"{output_dir}/cells"),
        output_dir,
        stream,
    )
    return spark.read.schema(cells.schema).parquet(f"{output_dir}/cells")


def _split_spans_by_block(outlines: DataFrame, grids: DataFrame) -> DataFrame:
    """Split basin spans at block boundaries and materialize them sorted by block key to enable data skipping."""
    spans = rasterize_basins(
        outlines,
        grids.withColumn("cell_area", cell_area_km2()),
        ["nodata", "cell_area"],
    )
    block_spans = spans.selectExpr(
        "*",
        f"int(row_idx div {BLOCK_SIZE}) AS tile_row",
        f"explode(sequence(int(first_col div {BLOCK_SIZE}), int(last_col div {BLOCK_SIZE}))) AS tile_col",
    ).selectExpr(
        "* EXCEPT (box_cells, first_col, last_col)",
        f"greatest(first_col, tile_col * {BLOCK_SIZE}) AS first_col",
        f"least(last_col, tile_col * {BLOCK_SIZE} + {BLOCK_SIZE - 1}) AS last_col",
    )
    return materialize(block_spans.orderBy(*BLOCK_KEY))


def _filter_spans_to_blocks(spans: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the spans within ``blocks``, pushing the blocks' fire, row and column ranges down to the scan."""
    key_ranges = blocks.agg(
        *(F.array(F.min(name), F.max(name)) for name in BLOCK_KEY)
    ).first()
    for name, (low, high) in zip(BLOCK_KEY, key_ranges):
        spans = spans.where(F.col(name).between(low, high))
    return spans.join(
        broadcast_if_small(blocks.select(*BLOCK_KEY)), list(BLOCK_KEY), "left_semi"
    )


def _merge_moments_idempotently(moments: DataFrame) -> DataFrame:
    """Merge stored and new moments, unless the stored row has the same ``batch`` and so already includes the new."""
    dedup_window = Window.partitionBy("huc_id", "fire_id", "batch").orderBy(
        F.desc("valid_cells")
    )
    deduplicated = (
        moments.repartition("huc_id")
        .withColumn("place", F.row_number().over(dedup_window))
        .where("place = 1")
    )
    return merge_burn_moments(deduplicated, F.max("batch").alias("batch"))
