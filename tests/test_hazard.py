import logging

import pytest
from pyspark.sql import functions as F

from burnshed.operators.hazard import (
    compute_hazard_index,
    rank_basins,
    risk_tier,
    tier_summary,
    score_weight_scenarios,
)
from burnshed.plans.labels import ingest_label_csv
from burnshed.settings import HazardSettings
from tests.helpers import write_input_file, make_df

BASINS_SCHEMA = (
    "huc_id string, fire_id bigint, debris_flow_prob double, pct_high_severity double"
)
PROBABILITY_ONLY_WEIGHTS = {"debris_flow_prob": 1.0}


def scores(spark, components, **options):
    basins = make_df(
        spark,
        [(str(index), 1, *values) for index, values in enumerate(components)],
        BASINS_SCHEMA,
    )
    return (
        compute_hazard_index(basins, **options)
        .orderBy("huc_id")
        .select("hazard_score", "risk_tier")
        .collect()
    )


def test_tier_boundaries(spark):
    scores_df = make_df(
        spark, [(score,) for score in (0, 24.9, 25, 50, 75, 100, None)], "score double"
    )
    tiers = [row[0] for row in scores_df.select(risk_tier(F.col("score"))).collect()]
    assert tiers == [
        "Low",
        "Low",
        "Moderate",
        "High",
        "Critical",
        "Critical",
        "Critical",
    ]


def test_tier_uses_unrounded_score(spark):
    assert scores(
        spark, [(0, 0), (0.24996, 0), (1, 0)], weights=PROBABILITY_ONLY_WEIGHTS
    ) == [
        (0, "Low"),
        (25, "Low"),
        (100, "Critical"),
    ]


def test_components_are_capped_and_missing_optional_columns_contribute_zero(spark):
    assert scores(spark, [(0, 0), (0, 50), (1, 400)]) == [
        (0, "Low"),
        (12.5, "Low"),
        (75, "Critical"),
    ]


def test_constant_component_normalizes_to_zero_even_for_nulls(spark):
    assert scores(spark, [(0, 7), (1, 7), (1, None)]) == [
        (0, "Low"),
        (50, "High"),
        (50, "High"),
    ]


def test_missing_component_gives_null_score_only_when_weighted(spark):
    components = [(0, 0), (1, 10), (0.5, float("nan"))]
    assert scores(spark, components)[2] == (None, "Critical")
    assert scores(spark, components, unscored_tier=None)[2] == (None, None)
    assert scores(spark, components, weights=PROBABILITY_ONLY_WEIGHTS)[2] == (
        50,
        "High",
    )


def test_rejects_invalid_weights_and_missing_columns(spark):
    with pytest.raises(ValueError, match="sum to 1.0"):
        scores(
            spark, [(0, 0)], weights={"debris_flow_prob": 0.6, "pct_high_severity": 0.6}
        )
    with pytest.raises(ValueError, match="sum to 1.0"):
        HazardSettings(weights={"debris_flow_prob": float("nan")})
    with pytest.raises(KeyError, match="pct_high_severity"):
        compute_hazard_index(
            make_df(spark, [], BASINS_SCHEMA).drop("pct_high_severity")
        )


def test_scenarios_warn_on_invalid_weight_sums_and_unknown_components(spark, caplog):
    scenarios = {
        "heavy": {"debris_flow_prob": 1.2},
        "typo": {"debris_flow_prob": 0.5, "slope": 0.5},
    }
    with caplog.at_level(logging.WARNING):
        result = score_weight_scenarios(
            make_df(spark, [("a", 1, 0.5, 1.0)], BASINS_SCHEMA), scenarios
        )
    assert [row.scenario for row in result.collect()] == ["typo"]
    assert (
        "'heavy' is rejected" in caplog.text
        and "1.2" in caplog.text
        and "['slope']" in caplog.text
    )


def test_summary_includes_all_tiers_and_rounds_half_to_even(spark):
    rows = [
        (1, "Low", score, None, area)
        for score, area in ((0.1, 0.05), (0.2, 0.1), (0.45, 0.1), (None, float("inf")))
    ]
    hazard = make_df(
        spark,
        rows,
        "fire_id bigint, risk_tier string, hazard_score double, debris_flow_prob double, burn_area_km2 double",
    )
    summary = (
        tier_summary(hazard, make_df(spark, [], "fires"), advice={})
        .orderBy("tier_order")
        .collect()
    )
    assert [row.basin_count for row in summary] == [0, 0, 0, 4]
    assert summary[3][1:] == ("Low", 4, "Wildfire Event", 4, 0.2, 0.2, 0.0, "Unknown")


def test_ranks_skewed_fire_with_tied_scores_across_partitions(spark, cluster_sized):
    metric_cols = (
        "debris_flow_prob",
        "pct_high_severity",
        "slope_p90",
        "max_accum_24h_mm",
        "burn_area_km2",
    )
    hazard = spark.range(3000).selectExpr(
        "lpad(id, 5, '0') AS huc_id",
        "if(id < 2900, 1, id) AS fire_id",
        "'Low' AS risk_tier",
        "double(nullif(id % 3, 2)) AS hazard_score",
        *(f"double(null) AS {name}" for name in metric_cols),
    )
    ranked = rank_basins(hazard).orderBy("fire_id", "hazard_rank").collect()
    assert [row.hazard_rank for row in ranked] == [*range(1, 2901), *[1] * 100]
    assert [int(row.huc_id) for row in ranked[:2900]] == [
        *range(1, 2900, 3),
        *range(0, 2900, 3),
        *range(2, 2900, 3),
    ]


def test_label_ingestion_preserves_raw_ids(spark, tmp_path):
    write_input_file(tmp_path, "watersheds", [("007", 1, None, None, None)])
    write_input_file(tmp_path, "past_basins", [("008", 2, *[None] * 14)])
    # Synthetic label rows with deliberately malformed IDs.
    (tmp_path / "labels.csv").write_text(
        'huc_id,debris_flow\n007,1\n007,0\n007,1\n7,1\n008 ,\n008,9\n,1\n"",1\n'
    )
    assert sorted(
        ingest_label_csv(spark, str(tmp_path), str(tmp_path / "labels.csv")).collect()
    ) == [
        ("007", 3, 1, True, True),
        ("008", 1, 0, False, True),
        ("008 ", 1, 0, False, False),
        ("7", 1, 1, False, False),
    ]
