"""Fingerprint-based similarity between each document, an edited version of it, and its neighbouring document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnshed.llm.fingerprints import compare_versions
from burnshed.llm.id_ranges import IdRanges
from burnshed.operators.partitioning import get_shuffle_partitions


def compute_version_similarity(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute each document's fingerprint and its similarity to the next document and to ``edit_fn(text, next_text)``.

    Null text is treated as empty, and texts are never truncated. Returns one row per input row, with the next document
    defined by :func:`with_next_text`. Empty input yields no rows, and other input columns are ignored.
    """
    texts_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    versions_df = with_next_text(texts_df).withColumn(
        "edited", edit_fn(F.col("text"), F.col("next_text"))
    )
    column_renames = {
        "old_fingerprint": "fingerprint",
        "new_fingerprint": "edited_fingerprint",
        "likeness": "near_edited",
    }
    edits_df = (
        compare_versions(versions_df, "text", "edited")
        .withColumnsRenamed(column_renames)
        .withColumns(
            {
                "n_removed": F.size("removed"),
                "n_added": F.size("added"),
                "sketch_width": F.col("width"),
            }
        )
    )
    return compare_versions(edits_df, "text", "next_text").select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *column_renames.values(),
        F.col("likeness").alias("near_next"),
        "n_removed",
        "n_added",
        "sketch_width",
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next lower ``doc_id``. The lowest id wraps around to the highest.

    Null ids sort first, and rows with the same id are ordered by text. A single shuffle range-partitions the texts
    by id. The last document of each range is replicated into the next partition so that ``lag`` works at boundaries.
    """
    ranges = IdRanges.of(docs, get_shuffle_partitions(docs))
    source_range = F.col("home")
    range_offsets = F.when(
        F.col("doc_id").eqNullSafe(ranges.highest_of(source_range)), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    partitioned_df = docs.withColumn("home", ranges.number()).withColumn(
        "visiting", F.explode(range_offsets)
    )
    partitioned_df = partitioned_df.withColumn(
        "range", (source_range + F.col("visiting")) % len(ranges)
    ).repartitionById(len(ranges), "range")
    window_spec = Window.partitionBy("range").orderBy(
        F.desc("visiting"), "doc_id", "text"
    )
    paired_df = partitioned_df.withColumn("next_text", F.lag("text").over(window_spec))
    return paired_df.where(F.col("visiting") == 0).select("doc_id", "text", "next_text")
