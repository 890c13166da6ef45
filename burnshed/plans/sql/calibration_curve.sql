SELECT provider, bin_idx::INTEGER AS bin_idx, count(*) AS case_count, avg(prob) AS mean_prob, avg(outcome) AS positive_share
FROM (SELECT *, unnest(range(10)) AS bin_idx FROM ${provider_cases})
WHERE (prob > bin_idx / 10 OR bin_idx = 0) AND prob <= (bin_idx + 1) / 10
GROUP BY ALL
