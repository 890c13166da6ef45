"""Lossless CSV I/O that round-trips leading zeros, surrounding whitespace, quotes, line breaks and nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting, where a backslash is not an escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header. Nulls become empty fields and empty strings are quoted."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, validating their headers against ``schema``."""
    # With a non-default nullValue, unquoted empty fields read as null while quoted ones stay empty strings.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\0")
        .csv(path)
    )
