"""Ingestion job for manually maintained training labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.operators.outcomes import deduplicate_labels
from burnshed.sources.basins import read_label_csv
from burnshed.sources.tables import Tables
from burnshed.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)


def ingest_label_csv(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Deduplicate CSV labels by basin ID, flagging conflicts and whether the ID matches a current or past basin."""
    tables = Tables(spark, data_dir)
    known_ids = (
        tables.read("watersheds")
        .select("huc_id")
        .union(tables.read("past_basins").select("huc_id"))
        .distinct()
    )
    labels = deduplicate_labels(read_label_csv(spark, csv_path)).join(
        known_ids.withColumn("is_known", F.lit(True)), "huc_id", "left"
    )
    labels, counts = materialize_with_metrics(
        labels.fillna({"is_known": False}),
        labelled=F.count("*"),
        positive=F.count_if(F.col("debris_flow") == 1),
        unknown=F.count_if(~F.col("is_known")),
    )
    logger.info(
        "%(labelled)d basins are labelled, %(positive)d of them positive; %(unknown)d ids are unknown.",
        counts,
    )
    return labels
