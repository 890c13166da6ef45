"""A compressed, random-access store of token ids. Any document can be read with a single seek.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all frames share one
dictionary, trained on the token ids of short documents. A store is a folder containing:

- ``frames/shard-<n>.zst``: the frames, in ascending ``doc_id`` order within and across shards;
- ``index``: a Parquet table of ``doc_id``, ``shard``, ``byte_offset``, ``byte_length``, ``start`` and ``n_tokens``;
- ``dictionary.zdict``: the compression dictionary;
- ``manifest.json``: the dictionary's SHA-256, the token id dtype and the token count. It is written last.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from burnshed.llm.id_ranges import IdRanges
from burnshed.llm.texts import row_key, with_text_columns
from burnshed.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZER_BATCH_BYTES,
    DocumentEncoder,
)
from burnshed.llm.words import counts_to_offsets
from burnshed.operators.partitioning import get_shuffle_partitions
from burnshed.operators.sampling import sample_by_hash
from burnshed.sinks.files import (
    resolve_arrow_path,
    exists,
    get_folder_uri,
    make_folder,
    read_bytes,
    task_file,
    write_bytes,
)
from burnshed.workspace import materialize, temporary_stages

logger = logging.getLogger(__name__)

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "byte_offset": pa.int64(),
        "byte_length": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_INDEX_BATCH_ROWS = 10_000
_READ_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenStoreSettings:
    """Compression and sharding settings for a token store.

    The dictionary is trained on up to ``sample_rows`` documents of at most ``short_text_bytes`` each.
    ``shards`` defaults to the session's number of shuffle partitions.
    """

    dictionary_bytes: int = 64 << 10
    sample_rows: int = 4_000
    short_text_bytes: int = 4 << 10
    level: int = 3
    shards: int | None = None


@dataclass(frozen=True)
class TokenStore:
    """A token store opened for reading."""

    index: DataFrame
    frames_uri: str
    dictionary: bytes
    id_type: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open a fully written store, validating the dictionary's checksum against the manifest."""
        manifest = json.loads(read_bytes(spark, f"{folder}/manifest.json"))
        dictionary = read_bytes(spark, f"{folder}/dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {folder} is not the one that its frames were written with."
            )
        index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{folder}/index"
        )
        return cls(
            index,
            get_folder_uri(spark, f"{folder}/frames"),
            dictionary,
            manifest["id_type"],
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Add a packed ``ids`` column to the given :attr:`index` rows (default: all), reading only their frames."""
        uri = self.frames_uri
        dictionary = self.dictionary
        id_type = self.id_type

        def read_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress
            for batch in batches:
                for run in _iter_contiguous_runs(batch):
                    ids = [
                        _cast_token_ids(decompress(frame), id_type, TOKEN_ID_DTYPE)
                        for frame in _read_frames(uri, run)
                    ]
                    yield run.append_column("ids", pa.array(ids, pa.binary()))

        entries = (self.index if entries is None else entries).select(
            *_INDEX_SCHEMA.names
        )
        sorted_entries = entries.repartitionById(
            get_shuffle_partitions(entries), "shard"
        ).sortWithinPartitions("shard", "byte_offset")
        return sorted_entries.mapInArrow(
            read_token_ids, from_arrow_schema(_INDEX_SCHEMA).add("ids", "binary")
        )


def write_token_store(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    settings: TokenStoreSettings = TokenStoreSettings(),
) -> TokenStore:
    """Tokenize each text without truncation and write the token ids to ``folder``, which must not already exist.

    ``start`` is the total token count of all preceding documents. A null or empty text is stored as just the end
    token. Null ``doc_id`` values sort first, and rows with a duplicate ``doc_id`` are all stored, ordered by frame
    bytes. Empty input produces an empty store. Other input columns are ignored. Compression runs before the shuffle,
    so frames are shuffled instead of raw text.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    docs = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    id_type = "<u2" if encoder.highest_id < 1 << 16 else "<u4"
    dictionary = _train_dictionary(docs, encoder, id_type, settings)
    shards = IdRanges.of(docs, settings.shards or get_shuffle_partitions(docs))
    uri = make_folder(spark, f"{folder}/frames")

    def encode_and_compress(texts: list[bytes]) -> dict[str, list]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            settings.level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        packed_ids = encoder.encode(texts)
        return {
            "n_tokens": [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed_ids],
            "frame": [
                compressor.compress(_cast_token_ids(ids, TOKEN_ID_DTYPE, id_type))
                for ids in packed_ids
            ],
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_shards(
            uri, (row for batch in batches for row in batch.to_pylist())
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), _INDEX_SCHEMA)
            for chunk in batched(entries, _INDEX_BATCH_ROWS)
        )

    frames = with_text_columns(
        docs, encode_and_compress, "n_tokens long, frame binary", TOKENIZER_BATCH_BYTES
    )
    sorted_frames = (
        frames.select("doc_id", shards.number().alias("shard"), "n_tokens", "frame")
        .repartitionById(len(shards), "shard")
        .sortWithinPartitions("doc_id", "frame")
    )
    with temporary_stages(spark):
        entries = materialize(
            sorted_frames.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        )
        tokens_per_shard = dict(entries.groupBy("shard").sum("n_tokens").collect())
        shard_offsets = counts_to_offsets(
            [tokens_per_shard.get(shard, 0) for shard in range(len(shards))]
        )
        entries.withColumn(
            "start", F.col("start") + F.get(F.lit(shard_offsets), "shard")
        ).write.parquet(f"{folder}/index")
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "tokens": int(shard_offsets[-1]),
    }
    write_bytes(spark, f"{folder}/dictionary.zdict", dictionary)
    write_bytes(spark, f"{folder}/manifest.json", json.dumps(manifest).encode())
    return TokenStore.open(spark, folder)


def _cast_token_ids(
    ids: bytes, source_dtype: DTypeLike, target_dtype: DTypeLike
) -> bytes:
    return np.frombuffer(ids, source_dtype).astype(target_dtype).tobytes()


def _train_dictionary(
    docs: DataFrame,
    encoder: DocumentEncoder,
    id_type: str,
    settings: TokenStoreSettings,
) -> bytes:
    short_docs = docs.where(F.octet_length("text") <= settings.short_text_bytes).select(
        row_key().alias("key"), "text"
    )
    texts = sample_by_hash(
        short_docs, "key", settings.sample_rows, short_docs.count()
    ).toArrow()["text"]
    samples = [
        _cast_token_ids(ids, TOKEN_ID_DTYPE, id_type)
        for ids in encoder.encode(texts.cast(pa.binary()).to_pylist())
    ]
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        logger.warning(
            "%d short texts are too few to train a dictionary; they serve as one themselves.",
            len(samples),
        )
        return b"".join(samples)[-settings.dictionary_bytes :]


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.zst"


def _write_shards(uri: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Stream frames to their shard files, yielding index entries with ``start`` relative to the shard."""
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        byte_offset = token_offset = 0
        with task_file(uri, _shard_file_name(shard)) as file:
            for row in shard_rows:
                byte_length = file.write(row.pop("frame"))
                yield {
                    **row,
                    "byte_offset": byte_offset,
                    "byte_length": byte_length,
                    "start": token_offset,
                }
                byte_offset += byte_length
                token_offset += row["n_tokens"]


def _iter_contiguous_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into size-bounded runs whose frames are contiguous within one shard file."""
    _, shard, offset, length, _, token_counts = (
        column.to_numpy(zero_copy_only=False) for column in entries.columns
    )
    batch_ids = token_counts.cumsum() // _READ_BATCH_TOKENS
    is_boundary = (
        (np.diff(shard) != 0)
        | (np.diff(offset) != length[:-1])
        | (np.diff(batch_ids) != 0)
    )
    boundaries = [0, *np.flatnonzero(is_boundary) + 1, len(entries)]
    return (entries[start:end] for start, end in pairwise(boundaries))


def _read_frames(uri: str, run: pa.RecordBatch) -> list[bytes]:
    filesystem, folder = resolve_arrow_path(uri)
    offsets = counts_to_offsets(run["byte_length"].to_numpy()).tolist()
    with filesystem.open_input_file(
        f"{folder}/{_shard_file_name(run['shard'][0].as_py())}"
    ) as file:
        data = file.read_at(offsets[-1], run["byte_offset"][0].as_py())
    return [data[start:end] for start, end in pairwise(offsets)]
