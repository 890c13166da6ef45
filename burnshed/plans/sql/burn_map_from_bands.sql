WITH ratios AS ${burn_ratios},
drops AS (
    SELECT fire_id, pre.row_idx, pre.col_idx, (pre.nbr - post.nbr) * 1000 AS dnbr
    FROM ratios AS pre JOIN ratios AS post USING (fire_id, crs, x, y)
    WHERE pre.phase = 'pre' AND post.phase = 'post'
)
SELECT drops.*, coalesce(code, 0)::TINYINT AS severity_code
FROM drops LEFT JOIN ${severity_ranges} ON dnbr >= low AND dnbr < high
