"""Corpus pipeline: drop toxic, low-quality and near-duplicate documents, then pack the rest into training sequences.

Every stage handles texts of any length without truncation and returns no rows for empty input. The three filters
preserve all input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.llm.near_duplicates import drop_near_duplicates
from burnshed.llm.packing import PackingSettings, assemble_sequences, pack_documents
from burnshed.llm.quality import drop_low_quality
from burnshed.llm.queries import BYTE_BPE_FILE
from burnshed.llm.tables import read_labels, read_table
from burnshed.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from burnshed.llm.toxicity import drop_toxic
from burnshed.workspace import make_unique_path, release_driver_memory, write_and_reload


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as an empty string, and a null or missing language uses the default threshold. Rows with a null
    or duplicate ID are scored on their own text, so identical rows are either all kept or all dropped.
    """
    release_driver_memory(spark)
    return drop_toxic(docs, read_labels(spark, sf_dir, "toxic"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all whose text is null or has no words.

    Each row is scored on its text alone, regardless of its ID. Rows scoring exactly at the threshold are kept.
    """
    release_driver_memory(spark)
    return drop_low_quality(docs, read_labels(spark, sf_dir, "quality"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles.

    Texts without words are never clustered. Duplicate rows are kept once, and a null ID is kept only if its cluster
    has no other ID.
    """
    release_driver_memory(spark)
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the document segments with their token IDs.

    Each document ends with EOS token ID 1, so null text yields only that token. Every row is packed, including those
    with a null or duplicate ID. Other columns are ignored.
    """
    release_driver_memory(spark)
    segments_df = pack_documents(
        docs, DocumentEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=1)
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = make_unique_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def build_training_sequences(
    spark: SparkSession, sf_dir: str, pad_id: int = 0
) -> DataFrame:
    """Call :func:`run` and concatenate the segments into training rows: ``sequence_id``, ``n_tokens``, ``ids``.

    Token IDs are little-endian unsigned 32-bit integers, padded to 2048 tokens unless ``n_tokens`` is a power of two.
    """
    return assemble_sequences(run(spark, sf_dir), PackingSettings().length, pad_id)
