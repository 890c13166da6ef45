SELECT fire_id, event_name, count(*) AS total_basins,
       count(*) FILTER (risk_tier = 'Critical') AS critical_count,
       count(*) FILTER (risk_tier = 'High') AS high_count,
       count(*) FILTER (risk_tier = 'Moderate') AS moderate_count,
       count(*) FILTER (risk_tier = 'Low') AS low_count,
       count(*) - count(hazard_score) AS unscored_count,
       coalesce(round_even(round(sum(burn_area_km2) * 10, 8), 0) / 10, 0) AS total_burn_area_km2
FROM ${scored_archive}
GROUP BY fire_id, event_name
