-- One row per archived basin and component of the score, capped but not yet scaled.
WITH basins AS (
    SELECT * FROM past_basins
    LEFT JOIN (SELECT huc_id, prob FROM ${provider_cases} WHERE provider = 'agency') USING (huc_id)
)
SELECT huc_id, fire_id, prob, component, if(isfinite(raw), least(raw, cap), NULL) AS value
FROM (
    SELECT *, unnest(['prob', 'burn', 'slope', 'rain']) AS component,
           unnest([prob, pct_high_severity, slope_p90, max_accum_24h_mm]) AS raw,
           unnest([1, 100, 60, 150]) AS cap
    FROM basins
)
