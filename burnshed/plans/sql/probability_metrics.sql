WITH cases AS ${provider_cases},
totals AS (
    SELECT provider, count(*) AS n_samples, sum(outcome)::BIGINT AS n_positive, avg((prob - outcome) ** 2) AS brier_score
    FROM cases GROUP BY provider
),
ranking AS (
    SELECT provider,
           sum(positives * (all_negatives - false_alarms + negatives / 2)) / max(all_positives * all_negatives) AS auc_roc,
           sum(positives * (hits / (hits + false_alarms))) / max(all_positives) AS average_precision
    FROM ${provider_thresholds} GROUP BY provider
),
bins AS (
    SELECT provider, abs(sum(outcome - prob)) AS gap
    FROM (SELECT *, unnest(range(10)) AS bin FROM cases)
    WHERE prob >= bin * 0.1::DOUBLE AND prob < (bin + 1) * 0.1::DOUBLE
    GROUP BY provider, bin
)
SELECT provider, n_samples, n_positive, auc_roc, brier_score, f1, coalesce(gaps, 0) / n_samples AS ece, average_precision
FROM totals
JOIN ranking USING (provider)
JOIN (SELECT provider, f1 FROM ${confusion_counts} WHERE threshold = 0.5) USING (provider)
LEFT JOIN (SELECT provider, sum(gap) AS gaps FROM bins GROUP BY provider) USING (provider)
