"""One HTML hazard report per fire, rendered with Spark expressions and written by the executors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.sinks.files import make_folder, task_file
from burnshed.workspace import run_concurrently

# Each report is rendered in chunks of this many basins; a single task then streams the chunks to the output file.
BASINS_PER_CHUNK = 50

_INDEX_SCHEMA = (
    "fire_id bigint, event_name string, total_basins bigint, top_huc_id string"
)

# Column name -> (heading, number format) for each displayed column.
_KPI_COLUMNS = {
    "total_basins": ("Basins assessed", "0"),
    "critical_count": ("Critical", "0"),
    "high_count": ("High", "0"),
    "total_burn_area_km2": ("Burned area (km²)", "0.0"),
}
_TIER_COLUMNS = {
    "risk_tier": ("Tier", None),
    "basin_count": ("Basins", "0"),
    "burn_area_km2": ("Burned area (km²)", "0.0"),
    "mean_hazard_score": ("Mean score", "0.0"),
    "mean_debris_flow_prob": ("Mean probability", "0.000"),
    "recommended_action": ("Advice", None),
}
_BASIN_COLUMNS = {
    "hazard_rank": ("Rank", "0"),
    "huc_id": ("Basin", None),
    "risk_tier": ("Tier", None),
    "hazard_score": ("Score", "0.00"),
    "debris_flow_prob": ("Debris-flow probability", "0.000"),
    "pct_high_severity": ("Severely burned (%)", "0.0"),
    "slope_p90": ("Slope, 90th percentile (°)", "0.0"),
    "max_accum_24h_mm": ("Heaviest 24 h rain (mm)", "0.0"),
    "burn_area_km2": ("Burned area (km²)", "0.0"),
}

_HTML_HEADER = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>%1$s: debris-flow hazard</title>
<style>
body { font-family: sans-serif; margin: 2em; }
h1 { white-space: pre-wrap; }
table { border-collapse: collapse; }
th, td { border-bottom: thin solid silver; padding: 0.3em 0.8em; text-align: left; }
.critical { background: mistyrose; } .high { background: bisque; } .moderate { background: lightyellow; }
</style>
</head>
<body>
<h1>%1$s</h1>
<p>Debris-flow hazard of the basins of fire %2$d. Created %3$s UTC.</p>
%4$s</table>
<h2>Risk tiers</h2>
%5$s</table>
<h2>Basins, most hazardous first</h2>
%6$s"""

_HTML_FOOTER = """</table>
<p>Missing figures are shown as 0. A basin that lacks the data for a score is listed last, in the most urgent tier.</p>
<p><strong>Warning:</strong> these results are estimates, and scores only compare the basins of this fire.
Confirm them in the field before acting on them.</p>
</body>
</html>
"""


def write_reports(
    kpis_df: DataFrame,
    tiers_df: DataFrame,
    ranking_df: DataFrame,
    path: str,
    basins_per_chunk: int = BASINS_PER_CHUNK,
) -> None:
    """Write each report to ``<path>/html/fire-<id>.html`` and an index table to ``<path>/index``.

    The input DataFrames are the outputs of ``compute_event_kpis``, ``tier_summary`` and ``rank_basins``.
    """
    spark = kpis_df.sparkSession
    tier_rows = F.sort_array(
        F.collect_list(
            F.struct("tier_order", _render_table_row(_TIER_COLUMNS).alias("html"))
        )
    )["html"]
    header_html = F.format_string(
        _HTML_HEADER,
        _escape_html(F.col("event_name")),
        "fire_id",
        F.lit(f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M}"),
        F.concat(_render_table_header(_KPI_COLUMNS), _render_table_row(_KPI_COLUMNS)),
        F.concat(_render_table_header(_TIER_COLUMNS), F.array_join("tier_rows", "")),
        _render_table_header(_BASIN_COLUMNS),
    )

    rank = F.col("hazard_rank")
    header_footer_df = kpis_df.join(
        tiers_df.groupBy("fire_id").agg(tier_rows.alias("tier_rows")), "fire_id"
    ).select(
        "fire_id",
        F.explode(
            F.create_map(F.lit(-1), header_html, "total_basins", F.lit(_HTML_FOOTER))
        ).alias("piece", "html"),
    )
    basin_rows = F.sort_array(
        F.collect_list(F.struct(rank, _render_table_row(_BASIN_COLUMNS).alias("html")))
    )["html"]
    body_df = ranking_df.groupBy(
        "fire_id", F.floor((rank - 1) / basins_per_chunk).alias("piece")
    ).agg(F.array_join(basin_rows, "").alias("html"))
    chunks_df = header_footer_df.unionByName(body_df).withColumn(
        "file", F.format_string("fire-%d.html", "fire_id")
    )
    folder_uri = make_folder(spark, f"{path}/html")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["html"].to_pylist())
        )
        for file_name, file_chunks in groupby(rows, key=lambda row: row[0]):
            with task_file(folder_uri, file_name) as stream:
                stream.writelines(html.encode() for _, html in file_chunks)
            yield pa.record_batch({"file": [file_name]})

    files_df = (
        chunks_df.repartition("file")
        .sortWithinPartitions("file", "piece")
        .mapInArrow(write_files, "file string")
    )
    top_basins_df = ranking_df.where(rank == 1).selectExpr(
        "fire_id", "huc_id AS top_huc_id"
    )
    index_df = kpis_df.select("fire_id", "event_name", "total_basins").join(
        top_basins_df, "fire_id"
    )
    run_concurrently(
        spark, files_df.count, lambda: index_df.write.parquet(f"{path}/index")
    )


def read_reports(
    spark: SparkSession, path: str, fire_id: int | None = None
) -> DataFrame:
    """Read the report index with each full document as ``report_html``, optionally for a single fire."""
    html_path = (
        f"{path}/html" if fire_id is None else f"{path}/html/fire-{fire_id}.html"
    )
    documents_df = spark.read.text(html_path, wholetext=True).select(
        F.regexp_extract("_metadata.file_name", r"^fire-(-?\d+)\.html$", 1)
        .cast("bigint")
        .alias("fire_id"),
        F.col("value").alias("report_html"),
    )
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .join(documents_df, "fire_id")
    )


def _escape_html(text: Column) -> Column:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(text, F.lit(""))


def _render_table_header(columns: Mapping[str, tuple[str, str | None]]) -> Column:
    return F.lit(
        f"<table>\n<tr>{''.join(f'<th>{title}</th>' for title, _ in columns.values())}</tr>\n"
    )


def _render_table_row(columns: Mapping[str, tuple[str, str | None]]) -> Column:
    values = [
        (
            F.expr(f"format_number({name}, '{number_format}')")
            if number_format
            else _escape_html(F.col(name))
        )
        for name, (_, number_format) in columns.items()
    ]
    cells_template = "<td>%s</td>" * len(values)
    css_class = (
        F.lower(_escape_html(F.col("risk_tier")))
        if "risk_tier" in columns
        else F.lit("headline")
    )
    return F.format_string(
        f'<tr class="%s">{cells_template}</tr>\n', css_class, *values
    )
