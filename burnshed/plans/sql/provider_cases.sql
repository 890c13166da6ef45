-- Each supplied probability with the known outcome of its basin.
SELECT DISTINCT provider, huc_id, prob, (huc_id IN ${flow_basins})::INTEGER AS outcome
FROM supplied_probs
WHERE isfinite(prob) AND prob BETWEEN 0 AND 1
