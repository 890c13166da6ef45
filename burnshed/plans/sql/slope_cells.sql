WITH dem AS ${elevations},
-- A cell with a slope is valid itself, or lies just east of a valid one.
places AS (
    SELECT DISTINCT fire_id, row_idx, col_idx + step AS col_idx, width, height,
           if(crs = 'EPSG:4326', dx * 111320 * cos(radians(y0 - height * dy / 2)), dx) AS x_metres,
           if(crs = 'EPSG:4326', dy * 110540, dy) AS y_metres
    FROM (SELECT *, unnest([0, 1]) AS step FROM dem)
),
gradients AS (
    SELECT p.fire_id, p.row_idx, p.col_idx,
           (e.value - w.value) / ((e.col_idx - w.col_idx) * x_metres) AS grad_x,
           (s.value - n.value) / ((s.row_idx - n.row_idx) * y_metres) AS grad_y
    FROM places AS p
    JOIN dem AS w ON w.fire_id = p.fire_id AND w.row_idx = p.row_idx AND w.col_idx = greatest(p.col_idx - 1, 0)
    JOIN dem AS e ON e.fire_id = p.fire_id AND e.row_idx = p.row_idx AND e.col_idx = least(p.col_idx + 1, p.width - 1)
    JOIN dem AS n ON n.fire_id = p.fire_id AND n.col_idx = p.col_idx AND n.row_idx = greatest(p.row_idx - 1, 0)
    JOIN dem AS s ON s.fire_id = p.fire_id AND s.col_idx = p.col_idx AND s.row_idx = least(p.row_idx + 1, p.height - 1)
    WHERE p.col_idx < p.width AND p.width > 1 AND p.height > 1
)
SELECT *, degrees(atan(sqrt(grad_x * grad_x + grad_y * grad_y))) AS slope_deg FROM gradients
