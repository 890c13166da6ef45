"""Document fingerprints for set reconciliation: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is inserted into one cell in each of three rows. A cell stores a count, the XOR of its digests and the XOR
of their checksums. Subtracting two sketches cancels the paragraphs common to both versions. A pure cell, one with a
single digest left, can be decoded, and removing that digest from its other cells exposes more pure cells (Eppstein et
al. 2011, "What's the Difference?"). If decoding stalls, the difference exceeds the sketch's capacity and both versions
are sketched again with a larger width.

A sketch is an array of its non-empty cells. Everything is a column expression, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ROWS = 3

# Cells per row of a stored fingerprint. Three rows of 16 can usually decode a difference of up to 25 paragraphs.
DEFAULT_SKETCH_WIDTH = 16

# The last retry uses billions of times the initial width, which exceeds the paragraph count of any text.
_GROWTH, _RETRIES = 4, 16


def compare_versions(
    rows: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Fingerprint the text columns ``old_col`` and ``new_col`` and decode their paragraph-level difference.

    Adds ``old_fingerprint`` and ``new_fingerprint``, the sorted digests of the ``removed`` and ``added`` paragraphs,
    the sketch ``width`` needed to decode them, and ``likeness``, the Jaccard similarity of the two paragraph sets.

    A paragraph is a non-blank line; order and duplicates are ignored. Null is treated as empty text, and two texts
    without paragraphs have likeness 1. Rows are processed independently, so duplicate rows are preserved. Input
    columns pass through unless an output column overwrites them.
    """
    # Store intermediate results in an output column that is overwritten at the end, to avoid column name collisions.
    state = F.col("likeness")
    digests = state["digests"]
    sketches = state["sketches"]
    steps = (
        F.struct(
            F.array(paragraph_digests(old_col), paragraph_digests(new_col)).alias(
                "digests"
            )
        ),
        state.withField(
            "sketches",
            F.transform(
                digests, lambda text_digests: build_sketch(text_digests, F.lit(width))
            ),
        ),
        state.withField(
            "change",
            decode_sketch_diff(subtract(sketches[0], sketches[1]), F.lit(width)),
        ),
        state.withField(
            "change",
            _retry_with_wider_sketch(state["change"], digests[0], digests[1], width),
        ),
    )
    for step in steps:
        # A single-row generator stops the optimizer from inlining one step into the lambdas of the next.
        rows = rows.withColumn("likeness", F.explode(F.array(step)))
    diff = state["change"]
    old_count = F.size(digests[0])
    similarity = F.try_divide(
        old_count - F.size(diff["removed"]), old_count + F.size(diff["added"])
    )
    return rows.withColumns(
        {
            "old_fingerprint": format_fingerprint(sketches[0], width),
            "new_fingerprint": format_fingerprint(sketches[1], width),
            **{name: diff[name] for name in ("removed", "added", "width")},
            "likeness": F.coalesce(similarity, F.lit(1.0)),
        }
    )


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's non-blank lines, ignoring line endings."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: F.btrim(line, F.lit(" \t\r\v\f")) != "")
    return F.array_distinct(
        F.transform(paragraphs, lambda line: F.xxhash64(F.rtrim(line, F.lit("\r"))))
    )


def build_sketch(digests: Column, width: Column) -> Column:
    """Build a sketch from an array of distinct digests."""
    return _sum_by_cell(_build_cell_entries(digests, 1, width))


def subtract(left: Column, right: Column) -> Column:
    """Return the difference of two sketches of the same width."""
    negated = F.transform(
        right,
        lambda cell: _cell_struct(
            cell["place"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    return _sum_by_cell(F.concat(left, negated))


def decode_sketch_diff(sketch_diff: Column, width: Column) -> Column:
    """Decode a sketch difference into the ``removed`` and ``added`` digests, its ``width`` and a ``complete`` flag."""

    def remove_pure_digests(state: Column, pure: Column) -> Column:
        entries = F.concat(
            state["cells"],
            _build_cell_entries(pure[0], -1, width),
            _build_cell_entries(pure[1], 1, width),
        )
        made_progress = F.size(pure[0]) + F.size(pure[1]) > 0
        cells = F.when(made_progress, _sum_by_cell(entries)).otherwise(state["cells"])
        return _decode_state_struct(
            cells,
            F.concat(state["removed"], pure[0]),
            F.concat(state["added"], pure[1]),
            made_progress,
        )

    def decode_step(state: Column, _: Column) -> Column:
        pure = F.array(
            _pure_cell_digests(state["cells"], 1),
            _pure_cell_digests(state["cells"], -1),
        )
        return F.when(
            state["moved"],
            _let(pure, lambda digests: remove_pure_digests(state, digests)),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        return F.struct(
            *(F.sort_array(state[side]).alias(side) for side in ("removed", "added")),
            width.cast("long").alias("width"),
            (F.size(state["cells"]) == 0).alias("complete"),
        )

    # Each step empties at least one cell, so the number of cells bounds the number of steps.
    empty = F.array().cast("array<long>")
    return _let(
        sketch_diff,
        lambda cells: F.aggregate(
            cells,
            _decode_state_struct(cells, empty, empty, F.lit(True)),
            decode_step,
            finalize,
        ),
    )


def format_fingerprint(cells: Column, width: int) -> Column:
    """Serialize a sketch as a string: the width, then each cell as ``place:count:digest:checksum``."""

    def format_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":",
            cell["place"],
            cell["count"],
            F.hex(cell["digest"]),
            F.hex(cell["checksum"]),
        )

    return F.concat_ws(" ", F.lit(str(width)), F.transform(cells, format_cell))


def parse_fingerprint(fingerprint: Column | str) -> Column:
    """Parse a stored fingerprint so that :func:`subtract` and :func:`decode_sketch_diff` can run without the text."""

    def parse_cell(fields: Column) -> Column:
        digest, checksum = (
            F.conv(fields[index], 16, -10).cast("long") for index in (2, 3)
        )
        return _cell_struct(
            fields[0].cast("long"), fields[1].cast("int"), digest, checksum
        )

    cells = F.filter(F.split(fingerprint, " "), lambda _, index: index > 0)
    return F.transform(cells, lambda cell: parse_cell(F.split(cell, ":")))


def _retry_with_wider_sketch(
    diff: Column, old_digests: Column, new_digests: Column, width: int
) -> Column:
    """Retry an incomplete decode with progressively wider sketches of both versions' digests."""

    def retry(attempt: Column, retry_width: Column) -> Column:
        sketch_diff = _sum_by_cell(
            F.concat(
                _build_cell_entries(old_digests, 1, retry_width),
                _build_cell_entries(new_digests, -1, retry_width),
            )
        )
        return F.when(attempt["complete"], attempt).otherwise(
            decode_sketch_diff(sketch_diff, retry_width)
        )

    widths = (
        F.lit(width * _GROWTH**power).cast("long") for power in range(1, _RETRIES + 1)
    )
    return F.aggregate(F.array(*widths), diff, retry)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _cell_struct(
    position: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return F.struct(
        position.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _decode_state_struct(
    cells: Column, removed: Column, added: Column, made_progress: Column
) -> Column:
    return F.struct(
        cells.alias("cells"),
        removed.alias("removed"),
        added.alias("added"),
        made_progress.alias("moved"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 24)


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (``sign`` 1) or delete (``sign`` -1) the digests."""

    def build_entries(digest: Column) -> Column:
        positions = (
            row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width)
            for row in range(SKETCH_ROWS)
        )
        return F.array(
            *(
                _cell_struct(position, F.lit(sign), digest, _checksum(digest))
                for position in positions
            )
        )

    return F.flatten(F.transform(digests, build_entries))


def _pure_cell_digests(cells: Column, sign: int) -> Column:
    """Return the distinct digests in pure cells whose count equals ``sign``."""
    pure_cells = F.filter(
        cells,
        lambda cell: (cell["count"] == sign)
        & (cell["checksum"] == _checksum(cell["digest"])),
    )
    return F.array_distinct(pure_cells["digest"])


def _sum_by_cell(entries: Column) -> Column:
    """Sum the entries by cell position and drop empty cells. Sorting keeps this fast for very long texts."""

    def merge(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum")
        )
        return _cell_struct(
            acc["place"], acc["count"] + entry["count"], digest, checksum
        )

    def sum_runs(sorted_entries: Column, run_ends: Column) -> Column:
        def sum_run(end: Column, run_index: Column) -> Column:
            start = F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1)) + 1
            return F.aggregate(
                F.slice(sorted_entries, start + 1, end - start),
                sorted_entries[end],
                merge,
            )

        return F.transform(run_ends, sum_run)

    def sum_sorted_entries(sorted_entries: Column) -> Column:
        def index_if_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["place"].eqNullSafe(F.get(sorted_entries, index + 1)["place"]),
                index,
            )

        return _let(
            F.array_compact(F.transform(sorted_entries, index_if_run_end)),
            lambda run_ends: sum_runs(sorted_entries, run_ends),
        )

    sorted_entries = F.array_sort(
        entries,
        lambda left, right: F.signum(left["place"] - right["place"]).cast("int"),
    )
    return F.filter(
        _let(sorted_entries, sum_sorted_entries),
        lambda cell: (cell["count"] != 0) | (cell["digest"] != 0),
    )
