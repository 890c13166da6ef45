SELECT huc_id, unnest(['parquet', 'csv']) AS file_format, fire_id, event_name, burn_area_km2,
       debris_flow_prob, hazard_score, risk_tier
FROM ${scored_archive}
