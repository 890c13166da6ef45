"""Streaming state for rasters: tracks each block's received cells and buffers values until all layers arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from burnshed.operators.raster import Tiles

BLOCK_KEY = ("fire_id", "tile_row", "tile_col")
BLOCK_SIZE = 32


def emit_completed_blocks(cells: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Emit each cell of a stream exactly once, in the micro-batch in which the last of its ``layers`` arrives.

    ``cells`` has ``fire_id``, ``layer``, ``row_idx``, ``col_idx`` and a single-precision ``value``; null and NaN values
    are ignored. The result has one row per block with newly completed cells, and one row-major array per layer in
    which all other cells are missing. For a completed cell, the state retains only one bit per layer.
    """
    shape = len(layers), BLOCK_SIZE**2

    def update_block_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        received = np.zeros(shape, bool)
        values = np.zeros(shape, np.float32)
        if state.exists:
            received_bits, buffered_values = state.get
            received = (
                np.unpackbits(np.frombuffer(received_bits, np.uint8))
                .view(bool)
                .reshape(shape)
            )
            values[received & ~received.all(axis=0)] = np.frombuffer(
                buffered_values, np.float32
            )
        already_emitted = received.all(axis=0)
        for batch in batches:
            indices = batch["layer"].to_numpy(), batch["slot"].to_numpy()
            received[indices], values[indices] = True, batch["value"].to_numpy()
        complete = received.all(axis=0)
        state.update(
            (np.packbits(received).tobytes(), values[received & ~complete].tobytes())
        )
        if (newly_complete := complete & ~already_emitted).any():
            yield pd.DataFrame(
                [(*key, *np.where(newly_complete, values, np.nan))],
                columns=[*BLOCK_KEY, *layers],
            )

    keyed_cells = cells.where(
        "row_idx >= 0 AND col_idx >= 0 AND NOT isnan(value) AND value IS NOT NULL"
    ).select(
        "fire_id",
        F.expr(f"int(row_idx div {BLOCK_SIZE}) AS tile_row"),
        F.expr(f"int(col_idx div {BLOCK_SIZE}) AS tile_col"),
        (F.array_position(F.lit(list(layers)), F.col("layer")) - 1).alias("layer"),
        F.expr(
            f"row_idx % {BLOCK_SIZE} * {BLOCK_SIZE} + col_idx % {BLOCK_SIZE} AS slot"
        ),
        F.col("value").cast("float"),
    )
    output_schema = ", ".join(
        [
            "fire_id bigint, tile_row int, tile_col int",
            *(f"{name} array<float>" for name in layers),
        ]
    )
    return keyed_cells.groupBy(*BLOCK_KEY).applyInPandasWithState(
        update_block_state,
        output_schema,
        "arrived binary, waiting binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def blocks_to_tiles(blocks: DataFrame) -> Tiles:
    """Wrap :func:`emit_completed_blocks` output as tiles, adding the layout that maps positions to an array ``slot``."""
    size_exprs = (
        f"{BLOCK_SIZE} AS {name}" for name in ("tile_height", "tile_width", "stride")
    )
    tiles = blocks.selectExpr(
        "*",
        f"tile_row * {BLOCK_SIZE} AS top",
        f"tile_col * {BLOCK_SIZE} AS `left`",
        *size_exprs,
    )
    return Tiles(tiles, BLOCK_SIZE, margin=0)
