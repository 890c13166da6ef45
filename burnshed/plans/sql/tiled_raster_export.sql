WITH levels AS (
    SELECT fire_id, factor, row_idx // factor AS level_row, col_idx // factor AS level_col,
           (height + factor - 1) // factor AS level_height, (width + factor - 1) // factor AS level_width,
           avg(value)::FLOAT::DOUBLE AS stored
    FROM (SELECT *, unnest([1, 2, 4, 8, 16, 32]) AS factor FROM ${elevations})
    GROUP BY ALL
)
SELECT fire_id, factor, level_row // 512 AS tile_row, level_col // 512 AS tile_col,
       least(512, level_height - level_row // 512 * 512) AS tile_height,
       least(512, level_width - level_col // 512 * 512) AS tile_width,
       count(*) AS valid_cells, min(stored) AS min_value, max(stored) AS max_value, avg(stored) AS mean_value
FROM levels
WHERE stored <> -9999
GROUP BY ALL
