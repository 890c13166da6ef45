SELECT fold_region, huc_id, left(huc_id, 2) AS huc_region, huc_region = fold_region AS is_test,
       (huc_id IN ${flow_basins})::INTEGER AS debris_flow
FROM (SELECT huc_id, unnest((SELECT list(DISTINCT left(huc_id, 2)) FROM past_basins)) AS fold_region FROM past_basins)
