WITH basins AS ${scored_archive},
tiers AS (
    SELECT *, unnest(['Critical', 'High', 'Moderate', 'Low']) AS risk_tier, unnest([1, 2, 3, 4]) AS tier_order,
           unnest(['Review at once, and pause new cover until the basin has been inspected.',
                   'Raise premiums to reflect the debris-flow risk.',
                   'Flag policies for a closer look at renewal.',
                   'Monitor routinely.']) AS recommended_action
    FROM (SELECT DISTINCT fire_id, event_name FROM basins)
)
SELECT fire_id, risk_tier, tier_order, event_name, count(huc_id) AS basin_count,
       coalesce(round_even(round(sum(burn_area_km2) * 10, 8), 0) / 10, 0) AS burn_area_km2,
       coalesce(round_even(round(avg(hazard_score) * 10, 8), 0) / 10, 0) AS mean_hazard_score,
       coalesce(round_even(round(avg(debris_flow_prob) * 1000, 8), 0) / 1000, 0) AS mean_debris_flow_prob,
       recommended_action
FROM tiers LEFT JOIN basins USING (fire_id, event_name, risk_tier)
GROUP BY ALL
