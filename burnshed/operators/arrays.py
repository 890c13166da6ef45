"""Apply a NumPy function to each packed row, or each bounded-size group, of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Arrays = Mapping[str, Any]


def flat_map_rows(
    df: DataFrame,
    func: Callable[[Arrays], Arrays],
    passthrough_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Expand each row into many: ``func`` returns the ``result_ddl`` columns, and ``passthrough_cols`` are repeated.

    ``func`` receives an array column as a NumPy array, and an array of structs as a dict of NumPy arrays.
    """
    passthrough_cols = list(passthrough_cols)
    output_schema, result_schema = _build_output_schemas(
        df, passthrough_cols, result_ddl
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                result = func(
                    {
                        name: _convert_arrow_scalar(batch[name][index])
                        for name in batch.schema.names
                    }
                )
                yield _build_result_batch(
                    result, result_schema, batch.select(passthrough_cols), index
                )

    return df.mapInArrow(process_batches, output_schema)


def map_groups(
    df: DataFrame,
    func: Callable[[Arrays], Arrays],
    keys: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to the columns of each group. The caller must ensure that group sizes are bounded."""
    keys = list(keys)
    output_schema, result_schema = _build_output_schemas(df, keys, result_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return _build_group_table(
            func(_table_to_arrays(group)), result_schema, group.select(keys)
        )

    return df.groupBy(*keys).applyInArrow(process_group, output_schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[Arrays, Arrays], Arrays],
    keys: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``keys``. A group may be missing from ``right_df``."""
    keys = list(keys)
    output_schema, result_schema = _build_output_schemas(left_df, keys, result_ddl)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return _build_group_table(
            func(_table_to_arrays(left), _table_to_arrays(right)),
            result_schema,
            left.select(keys),
        )

    # Re-alias the columns so that Spark does not report an ambiguous self-join when both sides share a source.
    left_df, right_df = (df.toDF(*df.columns) for df in (left_df, right_df))
    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(process_cogroup, output_schema)
    )


def _build_output_schemas(
    df: DataFrame, passthrough_cols: Sequence[str], result_ddl: str
) -> tuple[StructType, pa.Schema]:
    result_schema = StructType.fromDDL(result_ddl)
    return StructType(
        [df.schema[name] for name in passthrough_cols] + result_schema.fields
    ), to_arrow_schema(result_schema)


def _table_to_arrays(table: pa.Table) -> Arrays:
    return {
        name: _convert_arrow_array(table[name].combine_chunks())
        for name in table.column_names
    }


def _convert_arrow_scalar(value: pa.Scalar) -> Any:
    return (
        _convert_arrow_array(value.values)
        if value.is_valid and pa.types.is_list(value.type)
        else value.as_py()
    )


def _convert_arrow_array(values: pa.Array) -> Any:
    if pa.types.is_struct(values.type):
        return {
            field.name: _convert_arrow_array(child)
            for field, child in zip(values.type, values.flatten())
        }
    if pa.types.is_list(values.type):
        return _convert_arrow_array(values.flatten()).reshape(
            len(values), -1 if len(values) else 0
        )
    return values.to_numpy(zero_copy_only=False)


def _build_group_table(
    result: Arrays, result_schema: pa.Schema, keys: pa.Table
) -> pa.Table:
    return pa.Table.from_batches(
        [
            _build_result_batch(
                result, result_schema, keys.slice(0, 1).to_batches()[0], 0
            )
        ]
    )


def _build_result_batch(
    result: Arrays, result_schema: pa.Schema, passthrough: pa.RecordBatch, index: int
) -> pa.RecordBatch:
    columns = [pa.array(result[field.name], field.type) for field in result_schema]
    repeated = passthrough.take(np.full(len(columns[0]), index))
    return pa.record_batch(
        [*repeated.columns, *columns],
        names=[*passthrough.schema.names, *result_schema.names],
    )
