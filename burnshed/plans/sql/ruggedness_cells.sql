WITH dem AS ${elevations},
steps AS (SELECT *, unnest(range(-3, 4)) AS east FROM (SELECT *, unnest(range(-3, 4)) AS south FROM dem)),
folded AS (
    SELECT *, (row_idx + south + 4 * height::BIGINT) % (2 * height::BIGINT) AS r,
              (col_idx + east + 4 * width::BIGINT) % (2 * width::BIGINT) AS c
    FROM steps
),
squares AS (
    SELECT f.fire_id, f.row_idx, f.col_idx, abs(south) <= 1 AND abs(east) <= 1 AS is_near, (dem.value - f.value) ** 2 AS square
    FROM folded AS f
    JOIN dem ON dem.fire_id = f.fire_id
            AND dem.row_idx = least(r, 2 * f.height::BIGINT - 1 - r)
            AND dem.col_idx = least(c, 2 * f.width::BIGINT - 1 - c)
)
SELECT fire_id, row_idx, col_idx, sqrt(sum(square) FILTER (is_near)) AS tri, if(count(*) = 49, sqrt(sum(square)), NULL) AS tri_wide
FROM squares
GROUP BY fire_id, row_idx, col_idx
HAVING count(*) FILTER (is_near) = 9
