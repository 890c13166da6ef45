WITH points AS ${provider_thresholds}
SELECT provider, point_idx, prob AS threshold, hits / (hits + false_alarms) AS precision_value, hits / all_positives AS recall_value
FROM points
UNION
SELECT provider, 0, NULL, 1, 0 FROM points
