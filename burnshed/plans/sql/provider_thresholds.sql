-- Per provider and distinct probability, the cases of each outcome at it, at or above it, and in all.
SELECT *, row_number() OVER downward AS point_idx,
       sum(positives) OVER downward AS hits, sum(negatives) OVER downward AS false_alarms,
       nullif(sum(positives) OVER (PARTITION BY provider), 0) AS all_positives,
       nullif(sum(negatives) OVER (PARTITION BY provider), 0) AS all_negatives
FROM (SELECT provider, prob, sum(outcome) AS positives, sum(1 - outcome) AS negatives FROM ${provider_cases} GROUP BY ALL)
WINDOW downward AS (PARTITION BY provider ORDER BY prob DESC)
