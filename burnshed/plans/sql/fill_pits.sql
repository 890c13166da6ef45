SELECT fire_id, row_idx, col_idx, elevation, if(is_pit, lowest, elevation) AS filled_elevation, is_pit
FROM (
    SELECT fire_id, row_idx, col_idx, value AS elevation, min(beside) AS lowest, count(*) FILTER (beside > value) = 8 AS is_pit
    FROM ${neighbours}
    GROUP BY fire_id, row_idx, col_idx, value
)
