"""Splittable reader for GeoJSON feature collections of any size, producing one row per member object.

A task cannot determine from its split alone the nesting depth at which it starts, or whether it starts inside a string.
The first pass therefore counts each split's quotes and its net change in brace depth for both cases. Cumulative sums
then give the parser state at the start of each split, and the second pass extracts the objects that start in it.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnshed.operators.arrays import Arrays, flat_map_rows
from burnshed.operators.partitioning import repartition_round_robin
from burnshed.sinks.files import resolve_arrow_path, make_folder, task_file
from burnshed.workspace import (
    make_unique_path,
    mark_temporary,
    materialize,
    materialize_with_metrics,
)

SPLIT_BYTES = 32 << 20

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"


def read_collection_members(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the ``file`` and ``json`` text of each object nested directly in the root object: features and any ``crs``.

    ``path`` is a file, folder or glob pattern; files may be compressed as ``.gz``, ``.bz2`` or ``.zst``. Each task holds
    one split in memory, plus the rest of the feature that crosses its end. Raises ``ValueError`` if a file is truncated
    or has unbalanced quotes or braces.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file", "length")
    )
    offsets_sql = (
        f"explode(sequence(0, greatest(length - 1, 0), {split_bytes})) AS start"
    )
    splits_df = _decompress_files(files_df, split_bytes).selectExpr(
        "file", "plain", offsets_sql
    )
    num_splits = splits_df.count()
    counts_schema = "quotes bigint, from_outside bigint, from_inside bigint"
    counts_df = flat_map_rows(
        repartition_round_robin(splits_df, num_splits),
        partial(_count_quotes_and_depth, size=split_bytes),
        splits_df.columns,
        counts_schema,
    )

    file_window = Window.partitionBy("file").orderBy("start")
    depth_delta = F.expr("if(in_string, from_inside, from_outside)")
    is_last_split = F.isnull(F.lead("start").over(file_window))
    is_unbalanced = F.sum(depth_delta).over(file_window) != 0
    split_states_df = (
        counts_df.withColumn(
            "in_string", (F.sum("quotes").over(file_window) - F.col("quotes")) % 2 == 1
        )
        .withColumn("depth", F.sum(depth_delta).over(file_window) - depth_delta)
        .withColumn(
            "is_broken",
            is_last_split
            & (is_unbalanced | (F.sum("quotes").over(file_window) % 2 == 1)),
        )
    )
    split_states_df, metrics = materialize_with_metrics(
        split_states_df, broken=F.min(F.when(F.col("is_broken"), F.col("file")))
    )
    if metrics["broken"]:
        raise ValueError(f"{metrics['broken']} is not a complete JSON document.")
    return flat_map_rows(
        repartition_round_robin(split_states_df, num_splits),
        partial(_members, size=split_bytes),
        ["file"],
        "json string",
    )


def _decompress_files(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return each ``file`` with the URI (``plain``) and ``length`` of its uncompressed content.

    Compressed files are not splittable, so a single task decompresses each to shared storage, one chunk at a time.
    """
    spark = files_df.sparkSession
    is_compressed = F.col("file").rlike(_COMPRESSED_SUFFIX_PATTERN)
    uncompressed_df = files_df.where(~is_compressed).withColumn("plain", F.col("file"))
    if not (num_compressed := files_df.where(is_compressed).count()):
        return uncompressed_df
    temp_folder = make_unique_path(spark, "geojson")
    mark_temporary(temp_folder)
    decompress = partial(
        _decompress_file, folder=make_folder(spark, temp_folder), size=split_bytes
    )
    decompressed_df = flat_map_rows(
        repartition_round_robin(files_df.where(is_compressed), num_compressed),
        decompress,
        ["file"],
        "plain string, length bigint",
    )
    return uncompressed_df.unionByName(materialize(decompressed_df))


def _decompress_file(compressed: Arrays, folder: str, size: int) -> Arrays:
    (fs, path), file_name = (
        resolve_arrow_path(compressed["file"]),
        hashlib.sha256(compressed["file"].encode()).hexdigest(),
    )
    with fs.open_input_stream(path) as source, task_file(folder, file_name) as target:
        length = sum(map(target.write, iter(partial(source.read, size), b"")))
    return {"plain": [f"{folder}/{file_name}"], "length": [length]}


def _count_quotes_and_depth(split: Arrays, size: int) -> Arrays:
    with _open_input_file(split["plain"]) as file:
        _, is_quote, depth_deltas = _find_structural_chars(
            file.read_at(size, split["start"]), _is_escaped(file, split["start"])
        )
    odd_quote_parity = np.cumsum(is_quote) % 2 == 1
    return {
        "quotes": [is_quote.sum()],
        "from_outside": [depth_deltas[~odd_quote_parity].sum()],
        "from_inside": [depth_deltas[odd_quote_parity].sum()],
    }


def _members(split: Arrays, size: int) -> Arrays:
    with _open_input_file(split["plain"]) as file:
        is_escaped, lookahead_bytes = _is_escaped(file, split["start"]), size // 16 + 1
        while True:
            data = file.read_at(size + lookahead_bytes, split["start"])
            offsets, is_quote, depth_deltas = _find_structural_chars(data, is_escaped)
            depth_deltas *= np.cumsum(is_quote) % 2 == split["in_string"]
            depths = split["depth"] + np.cumsum(depth_deltas)
            start_offsets = offsets[
                (depth_deltas > 0) & (depths == 2) & (offsets < size)
            ]
            end_offsets = offsets[(depth_deltas < 0) & (depths == 1)][
                int(split["depth"] > 1) :
            ]
            if (
                len(end_offsets) >= len(start_offsets)
                or len(data) < size + lookahead_bytes
            ):
                return {
                    "json": [
                        data[start : end + 1]
                        for start, end in zip(
                            start_offsets.tolist(), end_offsets.tolist()
                        )
                    ]
                }
            lookahead_bytes *= 4


def _find_structural_chars(
    data: bytes, is_escaped: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of unescaped quotes and braces, a mask of which are quotes, and the depth change at each."""
    masked_bytes = np.frombuffer(
        re.sub(rb"(?s)\\.", b"__", (b"\\" if is_escaped else b" ") + data), np.uint8
    )[1:]
    offsets = np.flatnonzero(
        (masked_bytes == ord('"'))
        | (masked_bytes == ord("{"))
        | (masked_bytes == ord("}"))
    )
    chars = masked_bytes[offsets]
    return (
        offsets,
        chars == ord('"'),
        (chars == ord("{")).astype(int) - (chars == ord("}")),
    )


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    backslash_count = 0
    while (
        backslash_count < offset
        and file.read_at(1, offset - backslash_count - 1) == b"\\"
    ):
        backslash_count += 1
    return backslash_count % 2 == 1


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(uri)
    return fs.open_input_file(path)
