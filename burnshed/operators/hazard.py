"""Hazard scores (0 to 100), risk tiers, and summary tables for underwriters."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.functions.numeric import (
    clip,
    finite_or_null,
    round_half_even,
    round_aggregate,
)
from burnshed.operators.ordering import with_row_number
from burnshed.operators.partitioning import (
    join_lookup,
    attach_scalar_columns,
    with_group_aggregates,
)

logger = logging.getLogger(__name__)

Weights = Mapping[str, float]

# Default weights of the score components, and the caps applied before scaling.
DEFAULT_WEIGHTS: Weights = {
    "debris_flow_prob": 0.5,
    "pct_high_severity": 0.25,
    "slope_p90": 0.15,
    "max_accum_24h_mm": 0.1,
}
COMPONENT_CAPS = {
    "pct_high_severity": 100.0,
    "slope_p90": 60.0,
    "max_accum_24h_mm": 150.0,
}
COMPONENTS = tuple(DEFAULT_WEIGHTS)
OPTIONAL_COMPONENTS = ("slope_p90", "max_accum_24h_mm")
WEIGHT_TOLERANCE = 1e-5

# Minimum score for each risk tier, most severe first.
TIER_THRESHOLDS = {"Critical": 75, "High": 50, "Moderate": 25, "Low": 0}
TIERS = tuple(TIER_THRESHOLDS)
# Basins that cannot be scored default to the most severe tier so that they get a manual review.
UNSCORED_TIER = "Critical"
TIER_ADVICE = {
    "Critical": "Review at once, and pause new cover until the basin has been inspected.",
    "High": "Raise premiums to reflect the debris-flow risk.",
    "Moderate": "Flag policies for a closer look at renewal.",
    "Low": "Monitor routinely.",
}

DEFAULT_EVENT_NAME = "Wildfire Event"
RANKING_METRICS = (
    "hazard_score",
    "debris_flow_prob",
    "pct_high_severity",
    "slope_p90",
    "max_accum_24h_mm",
    "burn_area_km2",
)


def validate_weights(weights: Weights) -> None:
    """Raise ``ValueError`` if the weights don't sum to 1, and log a warning for unknown component names."""
    total = sum(weights.values())
    if not abs(total - 1) <= WEIGHT_TOLERANCE:
        raise ValueError(f"Weights must sum to 1.0, but these sum to {total:g}.")
    if unknown := [name for name in weights if name not in COMPONENTS]:
        logger.warning("The weights %s match no component and are ignored.", unknown)


def compute_hazard_index(
    basins: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    within: Sequence[str] = ("fire_id",),
    unscored_tier: str | None = UNSCORED_TIER,
) -> DataFrame:
    """Add ``hazard_score``, ``risk_tier`` and a ``norm_`` column per component.

    Components are min-max scaled per group of the ``within`` columns (across all basins if it is
    empty), so scores are relative. A null component makes the score null and the tier ``unscored_tier``.
    """
    validate_weights(weights)
    norm_columns = {
        f"norm_{name}": round_half_even(F.col("scaled")[name] * 100, 2)
        for name in COMPONENTS
    }
    return (
        _with_scaled_components(basins, within)
        .withColumns({**_build_score_columns(weights, unscored_tier), **norm_columns})
        .drop("scaled")
    )


def risk_tier(score: Column, unscored_tier: str | None = UNSCORED_TIER) -> Column:
    """Map an unrounded score to its risk tier."""
    tier = F.when(score.isNull(), F.lit(unscored_tier).cast("string"))
    for name in TIERS[:-1]:
        tier = tier.when(score >= TIER_THRESHOLDS[name], name)
    return tier.otherwise(TIERS[-1])


def score_weight_scenarios(
    basins: DataFrame,
    scenarios: Mapping[str, Weights],
    baseline: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each basin under every weight scenario. Scenarios whose weights don't sum to 1 are logged and skipped."""
    scenario_structs = []
    for name, weights in scenarios.items():
        try:
            validate_weights(weights)
        except ValueError as exc:
            logger.warning("Scenario %r is rejected. %s", name, exc)
        else:
            score_columns = (
                expr.alias(col_name)
                for col_name, expr in _build_score_columns(weights).items()
            )
            scenario_structs.append(
                F.struct(F.lit(name).alias("scenario"), *score_columns)
            )
    if not scenario_structs:
        raise ValueError("No scenario has weights that sum to 1.0.")
    return (
        _with_scaled_components(basins, ["fire_id"])
        .select(
            "huc_id",
            "fire_id",
            _build_score_columns(baseline)["risk_tier"].alias("baseline_tier"),
            F.inline(F.array(*scenario_structs)),
        )
        .selectExpr(
            "scenario",
            "huc_id",
            "fire_id",
            "hazard_score",
            "risk_tier",
            "risk_tier != baseline_tier AS tier_changed",
        )
    )


def with_event_name(
    df: DataFrame, fires: DataFrame, default: str | None = DEFAULT_EVENT_NAME
) -> DataFrame:
    """Add each fire's ``event_name`` to a fire-level or basin-level DataFrame."""
    spread_by = ["huc_id" if "huc_id" in df.columns else "fire_id"]
    joined = join_lookup(
        df, fires.select("fire_id", "event_name"), ["fire_id"], spread_by, how="left"
    )
    return joined.withColumn("event_name", F.coalesce("event_name", F.lit(default)))


def tier_summary(
    hazard: DataFrame, fires: DataFrame, advice: Mapping[str, str] = TIER_ADVICE
) -> DataFrame:
    """Return the basin count, burned area, means and recommended action per fire and tier, including empty tiers."""
    # Scores have two decimals, so summing whole hundredths is exact and a mean of x.x5 is a true rounding tie.
    score_hundredths = F.rint(F.col("hazard_score") * 100)
    aggregates = {
        "basin_count": F.count("*"),
        "burn_area_km2": round_aggregate(F.sum(finite_or_null("burn_area_km2")), 1),
        "mean_hazard_score": F.rint(
            F.try_divide(F.sum(score_hundredths), F.count(score_hundredths) * 10)
        )
        / 10,
        "mean_debris_flow_prob": round_aggregate(F.avg("debris_flow_prob"), 3),
    }
    tier_structs = [
        F.struct(
            F.lit(tier).alias("risk_tier"),
            F.lit(order).alias("tier_order"),
            F.lit(advice.get(tier, "Unknown")).alias("recommended_action"),
        )
        for order, tier in enumerate(TIERS, start=1)
    ]
    per_fire = (
        hazard.groupBy("fire_id", "risk_tier")
        .agg(
            F.struct(*(expr.alias(name) for name, expr in aggregates.items())).alias(
                "figures"
            )
        )
        .groupBy("fire_id")
        .agg(F.expr("collect_list(struct(risk_tier AS tier, figures)) AS by_tier"))
    )
    tier_stats = F.expr(
        "get(filter(by_tier, entry -> entry.tier = risk_tier), 0).figures"
    )
    return (
        with_event_name(per_fire, fires)
        .select("*", F.inline(F.array(*tier_structs)))
        .select(
            "fire_id",
            "risk_tier",
            "tier_order",
            "event_name",
            *(
                F.coalesce(tier_stats[name], F.lit(0)).alias(name)
                for name in aggregates
            ),
            "recommended_action",
        )
    )


def compute_event_kpis(hazard: DataFrame, fires: DataFrame) -> DataFrame:
    """Return one row per fire with its total, per-tier and unscored basin counts and its burned area."""
    aggregates = {
        "total_basins": F.count("*"),
        **tier_count_aggregates(),
        "unscored_count": F.count_if(F.col("hazard_score").isNull()),
        "total_burn_area_km2": round_aggregate(
            F.coalesce(F.sum(finite_or_null("burn_area_km2")), F.lit(0.0)), 1
        ),
    }
    per_fire = hazard.groupBy("fire_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return with_event_name(per_fire, fires).select("fire_id", "event_name", *aggregates)


def tier_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count basins by tier: ``critical_count``, ``high_count`` and so on."""
    return {
        f"{tier.lower()}_count": F.count_if(F.col("risk_tier") == tier)
        for tier in TIERS
    }


def rank_basins(hazard: DataFrame) -> DataFrame:
    """Rank each fire's basins by descending hazard score, nulls last, then fill missing metrics with 0."""
    cleaned = hazard.select(
        "huc_id",
        "fire_id",
        "risk_tier",
        *(finite_or_null(name).alias(name) for name in RANKING_METRICS),
    )
    ranked = with_row_number(
        cleaned,
        ["fire_id"],
        [F.desc_nulls_last("hazard_score"), "huc_id"],
        "hazard_rank",
    )
    return ranked.select(
        "huc_id", "fire_id", "hazard_rank", "risk_tier", *RANKING_METRICS
    ).fillna(0.0, RANKING_METRICS)


def get_top_basins(hazard: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` basins by score with their ``hazard_rank``, excluding unscored basins."""
    output_columns = ("fire_id", "debris_flow_prob", "hazard_score", "risk_tier")
    top_basins = (
        hazard.where("hazard_score IS NOT NULL")
        .orderBy(F.desc("hazard_score"), "huc_id")
        .limit(count)
    )
    sorted_basins = F.sort_array(
        F.collect_list(F.struct(-F.col("hazard_score"), "huc_id", *output_columns))
    )
    return (
        top_basins.agg(sorted_basins.alias("basins"))
        .selectExpr("posexplode(basins) AS (position, basin)")
        .selectExpr(
            "basin.huc_id",
            "position + 1 AS hazard_rank",
            *(f"basin.{name}" for name in output_columns),
        )
    )


def _with_scaled_components(basins: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add a ``scaled`` struct of the components min-max scaled to [0, 1]. A constant component scales to 0."""
    missing = [name for name in COMPONENTS if name not in basins.columns]
    if missing_required := [
        name for name in missing if name not in OPTIONAL_COMPONENTS
    ]:
        raise KeyError(
            f"The hazard index needs the columns {missing_required}; got {basins.columns}."
        )
    basins = basins.withColumns({name: F.lit(0.0) for name in missing})
    values = {
        name: (
            clip(finite_or_null(name), high=COMPONENT_CAPS[name])
            if name in COMPONENT_CAPS
            else finite_or_null(name)
        )
        for name in COMPONENTS
    }
    bounds = F.struct(
        *(
            F.struct(F.min(value).alias("low"), F.max(value).alias("high")).alias(name)
            for name, value in values.items()
        )
    ).alias("bounds")
    if within:
        with_bounds = with_group_aggregates(basins, within, ["huc_id"], bounds)
    else:
        with_bounds = attach_scalar_columns(basins, basins.agg(bounds))

    def min_max_scale(name: str) -> Column:
        low = F.col(f"bounds.{name}.low")
        high = F.col(f"bounds.{name}.high")
        return (
            F.when(low == high, 0.0)
            .otherwise((values[name] - low) / (high - low))
            .alias(name)
        )

    return with_bounds.select(
        *basins.columns, F.struct(*map(min_max_scale, COMPONENTS)).alias("scaled")
    )


def _build_score_columns(
    weights: Weights, unscored_tier: str | None = UNSCORED_TIER
) -> dict[str, Column]:
    terms = (
        F.col("scaled")[name] * float(weights[name])
        for name in COMPONENTS
        if name in weights
    )
    score = sum(terms, F.lit(0.0)) * 100
    return {
        "hazard_score": round_half_even(score, 2),
        "risk_tier": risk_tier(score, unscored_tier),
    }
