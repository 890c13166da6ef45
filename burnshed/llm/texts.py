"""Apply vectorized functions to the ``text`` column in size-bounded batches, and filter rows by content hash."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burnshed.operators.partitioning import broadcast_if_small

BATCH_BYTES = 1 << 19

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which uses significant memory at Spark's default of 64 MB.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in batches of about ``batch_bytes``. Texts are never split, and nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end].to_pylist()
    # Python workers are reused, so each allocator would otherwise retain its peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_text_columns(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Mapping[str, Any]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``batch_fn`` to each batch of texts.

    Only the ``text`` column is sent to Python. Input columns with the same names are replaced; all others are kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for texts in iter_text_batches(array, batch_bytes):
                result = batch_fn(texts)
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so the optimizer does not inline it into later filters and evaluate it twice.
    result_struct = F.arrow_udf(compute_columns, schema).asNondeterministic()("text")
    temp_col = schema.names[0]
    return docs.withColumn(temp_col, result_struct).withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def row_key() -> Column:
    """Return a hash of ``doc_id`` and ``text`` that distinguishes rows with null or duplicate ids.

    Only exact duplicates of id and text share both ``doc_id`` and this key.
    """
    return F.xxhash64("doc_id", "text")


def filter_by_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents that match ``keys_df`` on ``doc_id`` and ``row_key``."""
    keys_df = broadcast_if_small(keys_df.select("doc_id", "row_key")).alias("listed")
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id"))
    same_key = F.xxhash64("docs.doc_id", "docs.text") == F.col("listed.row_key")
    return docs.alias("docs").join(keys_df, same_id & same_key, how)
