WITH scored AS (
    SELECT huc_id, fire_id, debris_flow_prob, round_even(score * 100, 0) / 100 AS hazard_score,
           CASE WHEN score < 25 THEN 'Low' WHEN score < 50 THEN 'Moderate' WHEN score < 75 THEN 'High' ELSE 'Critical' END AS risk_tier
    FROM (SELECT *, (0.5 * chance + 0.25 * burn + 0.15 * slope + 0.1 * rain) * 100 AS score FROM ${scaled_across_fires})
    WHERE score IS NOT NULL
)
SELECT huc_id, (row_number() OVER (ORDER BY hazard_score DESC, huc_id))::INTEGER AS hazard_rank, * EXCLUDE (huc_id)
FROM scored
QUALIFY hazard_rank <= 100
