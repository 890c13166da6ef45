SELECT provider, observed_at::DATE AS observed_date, count(*) AS report_count,
       count(*) FILTER (prob >= 0.5 AND debris_flow_observed = 1 OR prob < 0.5 AND debris_flow_observed = 0) AS correct_count,
       correct_count / report_count AS accuracy
FROM (SELECT DISTINCT report_id, huc_id, debris_flow_observed, observed_at FROM observed_events WHERE observed_at IS NOT NULL)
JOIN ${provider_cases} USING (huc_id)
GROUP BY provider, observed_date
