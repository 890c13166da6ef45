SELECT huc_id, fire_id, debris_flow_prob, round_even(score * 100, 0) / 100 AS hazard_score,
       CASE WHEN score < 25 THEN 'Low' WHEN score < 50 THEN 'Moderate' WHEN score < 75 THEN 'High' ELSE 'Critical' END AS risk_tier,
       round_even(chance * 100 * 100, 0) / 100 AS norm_debris_flow_prob,
       round_even(burn * 100 * 100, 0) / 100 AS norm_pct_high_severity,
       round_even(slope * 100 * 100, 0) / 100 AS norm_slope_p90,
       round_even(rain * 100 * 100, 0) / 100 AS norm_max_accum_24h_mm
FROM (SELECT *, (0.5 * chance + 0.25 * burn + 0.15 * slope + 0.1 * rain) * 100 AS score FROM ${scaled_within_fire})
