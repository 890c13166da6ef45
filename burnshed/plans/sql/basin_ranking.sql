SELECT huc_id, fire_id,
       row_number() OVER (PARTITION BY fire_id ORDER BY basins.hazard_score DESC NULLS LAST, huc_id) AS hazard_rank,
       risk_tier,
       coalesce(hazard_score, 0) AS hazard_score,
       coalesce(debris_flow_prob, 0) AS debris_flow_prob,
       coalesce(pct_high_severity, 0) AS pct_high_severity,
       coalesce(slope_p90, 0) AS slope_p90,
       coalesce(max_accum_24h_mm, 0) AS max_accum_24h_mm,
       coalesce(burn_area_km2, 0) AS burn_area_km2
FROM ${scored_archive} AS basins
