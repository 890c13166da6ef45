SELECT left(huc_id, 2) AS huc_region, risk_tier, count(*) AS report_count, count(DISTINCT huc_id) AS basin_count,
       count(DISTINCT huc_id) FILTER (debris_flow_observed = 1) AS flow_basins,
       flow_basins / basin_count AS flow_rate,
       count(*) FILTER (is_correct) / count(*) AS accuracy
FROM ${observed_event_check}
GROUP BY huc_region, risk_tier
