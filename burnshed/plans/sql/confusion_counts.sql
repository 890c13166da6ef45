SELECT provider, threshold,
       count(*) FILTER (prob >= threshold AND outcome = 1) AS true_positive,
       count(*) FILTER (prob >= threshold AND outcome = 0) AS false_positive,
       count(*) FILTER (prob < threshold AND outcome = 1) AS false_negative,
       count(*) FILTER (prob < threshold AND outcome = 0) AS true_negative,
       coalesce(2 * true_positive / nullif(2 * true_positive + false_positive + false_negative, 0), 0) AS f1
FROM (SELECT *, unnest([0.1, 0.25, 0.5, 0.75, 0.9]::DOUBLE[]) AS threshold FROM ${provider_cases})
GROUP BY provider, threshold
