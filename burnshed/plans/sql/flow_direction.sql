SELECT fire_id, row_idx, col_idx,
       CASE WHEN beside < value THEN code WHEN beside = value THEN -1 ELSE -2 END AS flow_dir,
       if(beside < value, row_idx + south, NULL) AS to_row,
       if(beside < value, col_idx + east, NULL) AS to_col
FROM ${neighbours}
QUALIFY row_number() OVER (
    PARTITION BY fire_id, row_idx, col_idx
    ORDER BY (value - beside) / sqrt((east * dx) ** 2 + (south * dy) ** 2) DESC NULLS LAST, turn
) = 1
