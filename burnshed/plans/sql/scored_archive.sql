-- The hazard index with each basin's finite features and the name of its fire.
SELECT huc_id, fire_id, coalesce(event_name, 'Wildfire Event') AS event_name, debris_flow_prob, hazard_score, risk_tier,
       if(isfinite(pct_high_severity), pct_high_severity, NULL) AS pct_high_severity,
       if(isfinite(slope_p90), slope_p90, NULL) AS slope_p90,
       if(isfinite(max_accum_24h_mm), max_accum_24h_mm, NULL) AS max_accum_24h_mm,
       if(isfinite(burn_area_km2), burn_area_km2, NULL) AS burn_area_km2
FROM ${hazard_index} JOIN past_basins USING (huc_id, fire_id) LEFT JOIN fires USING (fire_id)
