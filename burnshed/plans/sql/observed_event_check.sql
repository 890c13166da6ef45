SELECT DISTINCT report_id, huc_id, fire_id, debris_flow_prob, hazard_score, risk_tier, debris_flow_observed,
       coalesce(debris_flow_prob >= 0.5 AND debris_flow_observed = 1 OR debris_flow_prob < 0.5 AND debris_flow_observed = 0, false)
           AS is_correct
FROM observed_events JOIN ${hazard_index} USING (huc_id)
