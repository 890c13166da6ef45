"""Readers for basin-level tables: historical features, labels, third-party probabilities and field reports.

Basin IDs are strings and are matched exactly. They are never trimmed, padded or cast to numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.numeric import finite_or_null
from burnshed.sinks.delimited import read_csv
from burnshed.sources.tables import SCHEMAS, Tables

DEFAULT_PROVIDER = "agency"


def read_historical_basins(tables: Tables) -> DataFrame:
    """Read historical basin features, replacing non-finite values with null. Columns absent from the source are omitted."""
    source_columns = tables.require("past_basins", ["huc_id", "fire_id"])
    basins_df = tables.read("past_basins")
    return basins_df.select(
        *(
            finite_or_null(name).alias(name) if dtype == "double" else name
            for name, dtype in basins_df.dtypes
            if name in source_columns
        )
    )


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read manually maintained labels from CSV files with the header ``huc_id,debris_flow``."""
    return read_csv(spark, path, SCHEMAS["basin_labels"])


def read_supplied_probs(tables: Tables) -> DataFrame:
    """Return the maximum ``prob`` per provider and basin, dropping invalid probabilities outside [0, 1]."""
    valid_df = tables.read("supplied_probs").where("prob BETWEEN 0 AND 1")
    return valid_df.groupBy("huc_id", "provider").agg(F.max("prob").alias("prob"))


def read_provider_probs(tables: Tables, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Return one provider's maximum valid probability per basin as ``debris_flow_prob``."""
    valid_df = (
        tables.read("supplied_probs")
        .where("prob BETWEEN 0 AND 1")
        .where(F.col("provider") == provider)
    )
    return valid_df.groupBy("huc_id").agg(F.max("prob").alias("debris_flow_prob"))


def read_field_reports(tables: Tables) -> DataFrame:
    """Read the field report inventory, dropping duplicate rows."""
    return tables.read("observed_events").distinct()
