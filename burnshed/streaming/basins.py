"""Streaming jobs for incoming basin features and field reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.model.forest import CalibratedForest
from burnshed.operators.outcomes import is_correct
from burnshed.operators.partitioning import repartition_round_robin, join_lookup
from burnshed.plans.models import train_and_save_archive_model
from burnshed.sinks.keyed_table import KeyedTable
from burnshed.sinks.publishing import is_published
from burnshed.sources.basins import read_supplied_probs
from burnshed.sources.tables import Tables
from burnshed.streaming.runner import StreamSettings, run_incremental_update, run_stream
from burnshed.workspace import make_unique_path, materialize


def stream_basin_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    model_path: str | None = None,
) -> DataFrame:
    """Score incoming basins with a saved model and append their debris-flow probabilities to a stored table.

    Without ``model_path``, the first run trains a model on the archive and saves it under ``output_dir`` for reuse.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "score-stream")
    if model_path is None:
        model_path = f"{output_dir}/model"
        if not is_published(spark, model_path):
            train_and_save_archive_model(tables, path=model_path)
    basin_stream = repartition_round_robin(
        tables.stream("past_basins", stream.files_per_batch)
    )
    scores = CalibratedForest.load(spark, model_path).score(basin_stream)
    scores = scores.select("huc_id", "fire_id", "debris_flow_prob", "debris_flow_pred")
    run_stream(
        spark,
        scores.writeStream.format("parquet").option("path", f"{output_dir}/scores"),
        output_dir,
        stream,
    )
    return spark.read.schema(scores.schema).parquet(f"{output_dir}/scores")


def stream_observed_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain accuracy per provider and observation date, allowing for arbitrarily late field reports."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "accuracy-stream")
    probabilities = materialize(read_supplied_probs(tables))
    month_partition = ("month", "trunc(observed_date, 'month')")
    reports = KeyedTable(
        spark, f"{output_dir}/reports", ("observed_date", "report_id"), *month_partition
    )
    accuracy = KeyedTable(
        spark, f"{output_dir}/accuracy", ("provider", "observed_date"), *month_partition
    )

    def process_batch(batch: DataFrame) -> None:
        dated_reports = batch.selectExpr(
            "* EXCEPT (observed_at)", "date(observed_at) AS observed_date"
        )
        valid_reports = materialize(
            dated_reports.dropna(subset=["huc_id", "observed_date"]).distinct()
        )
        reports.insert_new(valid_reports)
        affected_dates = valid_reports.select("observed_date").distinct()
        accuracy.upsert(
            join_lookup(
                reports.read_around(affected_dates),
                affected_dates,
                ["observed_date"],
                spread_by=["report_id"],
            )
            .groupBy("huc_id", "observed_date", "debris_flow_observed")
            .count()
            .join(probabilities, "huc_id")
            .groupBy("provider", "observed_date")
            .agg(
                F.sum("count").alias("report_count"),
                F.sum(
                    F.when(is_correct(F.col("prob")), F.col("count")).otherwise(0)
                ).alias("correct_count"),
            )
            .withColumn("accuracy", F.col("correct_count") / F.col("report_count"))
        )

    return run_incremental_update(
        accuracy, tables, "observed_events", process_batch, output_dir, stream
    )
