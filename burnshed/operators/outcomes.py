"""Ground truth: training labels, and backtests against field reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.operators.partitioning import join_lookup

# A debris flow is predicted at or above this probability.
DECISION_THRESHOLD = 0.5


def basin_region() -> Column:
    """Return a basin's region code, the first two characters of ``huc_id``."""
    return F.substring("huc_id", 1, 2)


def predict_label(prob: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return (prob >= threshold).cast("int")


def is_correct(prob: Column) -> Column:
    """Return whether the prediction matches ``debris_flow_observed``. Nulls and invalid codes count as incorrect."""
    return F.coalesce(
        predict_label(prob) == F.col("debris_flow_observed"), F.lit(False)
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per ``huc_id`` (1 if any of its rows is positive), with a row count and a conflict flag."""
    return (
        labels.where("huc_id != ''")
        .groupBy("huc_id")
        .agg(
            F.expr("count(*) AS label_rows"),
            F.expr("int(any(debris_flow <=> 1)) AS debris_flow"),
            F.expr("any(debris_flow <=> 1) AND any(debris_flow <=> 0) AS is_conflict"),
        )
    )


def with_labels(basins: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``debris_flow``: 1 if any label with exactly that ``huc_id`` is positive, else 0. Unlabelled basins get 0."""
    positive_labels = (
        labels.where("debris_flow = 1").select("huc_id", "debris_flow").distinct()
    )
    return basins.join(positive_labels, "huc_id", "left").fillna({"debris_flow": 0})


def evaluate_against_reports(hazard: DataFrame, reports: DataFrame) -> DataFrame:
    """Inner join field reports to their basins' hazard results, and flag whether each prediction was correct."""
    hazard_columns = ("fire_id", "debris_flow_prob", "hazard_score", "risk_tier")
    return join_lookup(
        reports,
        hazard.select("huc_id", *hazard_columns),
        ["huc_id"],
        spread_by=["report_id"],
    ).select(
        "report_id",
        "huc_id",
        *hazard_columns,
        "debris_flow_observed",
        is_correct(F.col("debris_flow_prob")).alias("is_correct"),
    )


def compute_flow_rate_by_tier(evaluated_reports: DataFrame) -> DataFrame:
    """Compute the share of reported basins with an observed flow, and the accuracy over reports, per region and tier."""
    per_basin = evaluated_reports.groupBy("huc_id", "risk_tier").agg(
        F.expr("count(*) AS reports"),
        F.expr("count_if(is_correct) AS correct"),
        F.expr("any(debris_flow_observed <=> 1) AS flowed"),
    )
    return per_basin.groupBy(basin_region().alias("huc_region"), "risk_tier").agg(
        F.expr("sum(reports) AS report_count"),
        F.expr("count(*) AS basin_count"),
        F.expr("count_if(flowed) AS flow_basins"),
        F.expr("count_if(flowed) / count(*) AS flow_rate"),
        F.expr("sum(correct) / sum(reports) AS accuracy"),
    )
