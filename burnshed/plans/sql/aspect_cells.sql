SELECT fire_id, row_idx, col_idx,
       if(is_level, -1, (ascent + 180) % 360) AS aspect_deg,
       if(is_level, -1, (ascent + 360) % 360) AS uphill_deg
FROM (
    SELECT *, degrees(atan2(grad_x, -grad_y)) AS ascent, abs(grad_x) < 1e-6 AND abs(grad_y) < 1e-6 AS is_level
    FROM ${slope_cells}
)
