-- The four components on a scale from 0 to 1 among all basins.
SELECT huc_id, fire_id, prob AS debris_flow_prob,
       max(scaled) FILTER (component = 'prob') AS chance, max(scaled) FILTER (component = 'burn') AS burn,
       max(scaled) FILTER (component = 'slope') AS slope, max(scaled) FILTER (component = 'rain') AS rain
FROM (
    SELECT *, min(value) OVER peers AS low, max(value) OVER peers AS high, if(low = high, 0, (value - low) / (high - low)) AS scaled
    FROM ${hazard_components}
    WINDOW peers AS (PARTITION BY component)
)
GROUP BY huc_id, fire_id, prob
