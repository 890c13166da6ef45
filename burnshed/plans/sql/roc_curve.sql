WITH points AS ${provider_thresholds}
SELECT provider, point_idx, prob AS threshold, false_alarms / all_negatives AS fpr, hits / all_positives AS tpr FROM points
UNION
SELECT provider, 0, NULL, 0, 0 FROM points
