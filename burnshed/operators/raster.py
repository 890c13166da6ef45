"""DataFrame representation for multiple rasters of arbitrary size.

Cells are packed into short row *strips* before their first shuffle. This deduplicates them map-side
and cuts the number of shuffled records by a factor of about 16. Neighbourhood operations regroup
the strips into square *tiles* with a margin (halo), so reading a neighbour is an array lookup. Strips
and tiles are sparse, so cost scales with the amount of data rather than a raster's declared extent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.functions.grid import HEADER_COLUMNS
from burnshed.operators.partitioning import join_lookup_by_band, repartition_by_key
from burnshed.workspace import materialize

CELL_KEYS = ("fire_id", "row_idx", "col_idx")
STRIP_WIDTH = 16
TILE_SIZE = 64

# When there are too many headers to broadcast, each is replicated once per band of this many raster rows.
BAND_ROWS = 32


def valid_value_sql(value: str) -> str:
    """Return SQL for a cell's value, or null if it is not finite or equals the header's ``nodata``."""
    return (
        f"if(abs({value}) < float('inf') AND NOT ({value} <=> nodata), {value}, null)"
    )


def pack_strips(
    cells: DataFrame, value_col: str, keys: tuple[str, ...] = ("fire_id",)
) -> DataFrame:
    """Pivot cells into strips that start at ``first_col``.

    A cell with no input row becomes null, and one with a null value becomes NaN. Duplicate cells keep
    the maximum value.
    """
    slots = ", ".join(
        f"max(value) FILTER (WHERE slot = {slot})" for slot in range(STRIP_WIDTH)
    )
    return (
        cells.where("row_idx >= 0 AND col_idx >= 0")
        .selectExpr(
            *keys,
            "row_idx",
            f"col_idx - col_idx % {STRIP_WIDTH} AS first_col",
            f"col_idx % {STRIP_WIDTH} AS slot",
            f"coalesce({value_col}, float('nan')) AS value",
        )
        .groupBy(*keys, "row_idx", "first_col")
        .agg(F.expr(f"array({slots}) AS values"))
    )


def pack_spans_into_strips(spans: DataFrame, value_col: str) -> DataFrame:
    """Pack spans into strips like :func:`pack_strips`, without exploding them to one row per cell."""
    slots = (
        f"max(value) FILTER (WHERE {slot} BETWEEN first_slot AND last_slot)"
        for slot in range(STRIP_WIDTH)
    )
    strip_starts = (
        f"sequence(first_col - first_col % {STRIP_WIDTH}, last_col, {STRIP_WIDTH})"
    )
    return (
        spans.selectExpr("*", f"explode({strip_starts}) AS start")
        .selectExpr(
            "fire_id",
            "row_idx",
            "first_col - start AS first_slot",
            "last_col - start AS last_slot",
            "start AS first_col",
            f"coalesce({value_col}, float('nan')) AS value",
        )
        .groupBy("fire_id", "row_idx", "first_col")
        .agg(F.expr(f"array({', '.join(slots)}) AS values"))
    )


@dataclass(frozen=True)
class Raster:
    """One raster per key, with headers in ``grids`` and data in ``strips``. Each strip also has the header columns."""

    grids: DataFrame
    strips: DataFrame
    keys: tuple[str, ...] = ("fire_id",)

    @classmethod
    def from_cells(
        cls,
        cells: DataFrame,
        grids: DataFrame,
        value_col: str,
        keys: tuple[str, ...] = ("fire_id",),
    ) -> Raster:
        """Build rasters from rows of ``row_idx``, ``col_idx`` and a value. Out-of-bounds cells are ignored."""
        return cls.from_strips(pack_strips(cells, value_col, keys), grids, keys)

    @classmethod
    def from_strips(
        cls, strips: DataFrame, grids: DataFrame, keys: tuple[str, ...] = ("fire_id",)
    ) -> Raster:
        """Build rasters by joining headers to the output of :func:`pack_strips`."""
        grids = grids.selectExpr(
            *keys,
            *HEADER_COLUMNS,
            "nodata" if "nodata" in grids.columns else "float(null) AS nodata",
        )
        joined = join_lookup_by_band(
            strips,
            grids,
            keys,
            f"row_idx div {BAND_ROWS}",
            f"(height - 1) div {BAND_ROWS}",
        )
        return cls(grids, joined.where("row_idx < height AND first_col < width"), keys)

    def where(self, header_condition: Column) -> Raster:
        """Filter rasters by a condition on their header columns."""
        return Raster(
            self.grids.where(header_condition),
            self.strips.where(header_condition),
            self.keys,
        )

    def union(self, other: Raster) -> Raster:
        """Return the union with ``other``. The two must have disjoint key values."""
        return Raster(
            self.grids.unionByName(other.grids),
            self.strips.unionByName(other.strips),
            self.keys,
        )

    def stored(self) -> Raster:
        """Materialize the strips so that they can be reused without recomputation."""
        return replace(self, strips=materialize(self.strips))

    def masked_strips(self) -> DataFrame:
        """Return the strips with nodata and non-finite values replaced by null."""
        all_valid = "array_max(values) - array_min(values) < float('inf') AND array_contains(values, nodata) IS NOT TRUE"
        return self.strips.withColumn(
            "values",
            F.expr(
                f"if({all_valid}, values, transform(values, v -> {valid_value_sql('v')}))"
            ),
        )

    def map_values(
        self, func: Callable[[Column], Column], value_type: str = "double"
    ) -> Raster:
        """Apply ``func`` to each valid value. Missing cells stay missing, and a null result marks a cell as missing."""
        mapped = F.transform(
            "values",
            lambda value: F.when(value.isNotNull(), func(value).cast(value_type)),
        )
        null_nodata = {"nodata": F.lit(None).cast("float")}
        strips = self.masked_strips().withColumns({"values": mapped, **null_nodata})
        return Raster(self.grids.withColumns(null_nodata), strips, self.keys)

    def listed_cells(self, *extra_cols: str) -> DataFrame:
        """Return every cell present in the input, with its header and its ``value`` as a double (null if invalid)."""
        return (
            self.strips.selectExpr("*", "posexplode(values) AS (slot, listed)")
            .where("listed IS NOT NULL AND first_col + slot < width")
            .selectExpr(
                *self.keys,
                *HEADER_COLUMNS,
                *extra_cols,
                "row_idx",
                "first_col + slot AS col_idx",
                f"double({valid_value_sql('listed')}) AS value",
            )
        )

    def cells(self, *extra_cols: str) -> DataFrame:
        """Return the cells that have a valid value, passing through ``extra_cols`` from their strips."""
        return self.listed_cells(*extra_cols).where("value IS NOT NULL")

    def tiles(self, margin: int = 0, size: int = TILE_SIZE) -> Tiles:
        """Regroup strips into ``size`` x ``size`` tiles, each padded with ``margin`` cells from its neighbours."""

        def tile_indices_sql(first: str, last: str, extent: str) -> str:
            lower = f"greatest({first} - {margin}, 0)"
            upper = f"least({last} + {margin}L, {extent} - 1)"
            return (
                f"explode(sequence(int({lower} div {size}), int({upper} div {size})))"
            )

        tile_bounds = (
            f"tile_row * {size} AS top",
            f"tile_col * {size} AS `left`",
            f"least({size}, height - tile_row * {size}) AS tile_height",
            f"least({size}, width - tile_col * {size}) AS tile_width",
            f"least({size}, width - tile_col * {size}) + {2 * margin} AS stride",
        )
        start = f"greatest(first_col, `left` - {margin})"
        stop = f"int(least(last_col, `left` + tile_width + {margin - 1}L))"
        segments = (
            self.masked_strips()
            .selectExpr(
                "*",
                f"least(first_col + {STRIP_WIDTH - 1}, width - 1) AS last_col",
                f"{tile_indices_sql('row_idx', 'row_idx', 'height')} AS tile_row",
            )
            .selectExpr(
                "*", f"{tile_indices_sql('first_col', 'last_col', 'width')} AS tile_col"
            )
            .selectExpr("*", *tile_bounds)
            .selectExpr(
                *self.keys,
                "tile_row",
                "tile_col",
                *HEADER_COLUMNS,
                f"(row_idx - top + {margin}) * stride + ({start} - `left` + {margin}) AS slot",
                f"slice(values, {start} - first_col + 1, {stop} - {start} + 1) AS run",
            )
        )
        gap = "piece.slot - if(i = 0, 0, pieces[i - 1].slot + size(pieces[i - 1].run))"
        assembled = (
            repartition_by_key(segments, *self.keys, "tile_row", "tile_col")
            .groupBy(*self.keys, "tile_row", "tile_col")
            .agg(
                F.expr("sort_array(collect_list(struct(slot, run))) AS pieces"),
                *(F.expr(f"first({name}) AS {name}") for name in HEADER_COLUMNS),
            )
            .selectExpr(
                "* EXCEPT (pieces)",
                *tile_bounds,
                f"flatten(transform(pieces, (piece, i) -> concat(array_repeat(null, {gap}), piece.run)))"
                " AS values",
            )
        )
        return Tiles(assembled, size, margin)


@dataclass(frozen=True)
class Tiles:
    """One row per tile, with its header and bounds: ``top``, ``left``, ``tile_height`` and ``tile_width``.

    ``values`` holds the tile and its margin in row-major order, with ``stride`` elements per row and
    null for missing cells. The array is truncated after the last strip present. The ``*_sql`` methods
    apply to the rows returned by :meth:`positions` and :meth:`positions_in`.
    """

    rows: DataFrame
    size: int
    margin: int

    def with_columns(self, columns: Mapping[str, Column]) -> Tiles:
        """Add columns that are computed once per tile."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def positions(self) -> DataFrame:
        """Explode each tile into one row per grid position, including positions without a value."""
        rows = self.rows.selectExpr(
            "*", "explode(sequence(top, top + tile_height - 1)) AS row_idx"
        )
        return self._along_row(rows, "`left`", "`left` + tile_width - 1")

    def positions_in(
        self, spans: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Return one row per position within each span, including the span's columns.

        Spans are shuffled to the tiles, so individual cells are never shuffled. The tiles are only
        repartitioned if ``num_partitions`` is given.
        """
        tile_keys = ["fire_id", "tile_row", "tile_col"]
        tile_spans = spans.selectExpr(
            "*",
            f"int(row_idx div {self.size}) AS tile_row",
            f"explode(sequence(int(first_col div {self.size}), int(last_col div {self.size}))) AS tile_col",
        )
        tile_spans, tiles = (
            df.repartition(num_partitions, *tile_keys) if num_partitions else df
            for df in (tile_spans, self.rows)
        )
        # Force a sort-merge join: both sides scale with the data, even when their source files are small.
        joined = tile_spans.join(tiles.hint("merge"), tile_keys)
        return self._along_row(
            joined,
            "greatest(first_col, `left`)",
            "least(last_col, `left` + tile_width - 1)",
        )

    def value_sql(self, row: str, col: str) -> str:
        """Return SQL for the value at a grid row and column, which must lie within the tile or its margin."""
        return f"double(get(values, {self._slot(row, col)}))"

    @staticmethod
    def neighbour_sql(row_offset: int | str = 0, col_offset: int | str = 0) -> str:
        """Return SQL for the value at an offset from the current position.

        Positive offsets point south and east. Their magnitude must not exceed the margin.
        """
        return f"double(get(values, slot{f' + ({row_offset}) * stride' if row_offset else ''}{f' + ({col_offset})' if col_offset else ''}))"

    def _along_row(self, rows: DataFrame, first_col: str, last_col: str) -> DataFrame:
        positions = rows.selectExpr(
            "*", f"explode(sequence({first_col}, {last_col})) AS col_idx"
        )
        return positions.selectExpr("*", f"{self._slot('row_idx', 'col_idx')} AS slot")

    def _slot(self, row: str, col: str) -> str:
        return f"int(({row} - top + {self.margin}) * stride + ({col} - `left` + {self.margin}))"
