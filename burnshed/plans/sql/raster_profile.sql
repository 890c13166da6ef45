SELECT fire_id, layer, crs, width, height, coalesce(cells, 0) AS valid_cells, min_value, max_value, mean_value,
       if(crs = 'EPSG:4326', dx * 111320 * cos(radians(y0 - height * dy / 2)), dx) AS cell_x_m,
       if(crs = 'EPSG:4326', dy * 110540, dy) AS cell_y_m,
       if(crs = 'EPSG:4326', (dx * 111) ** 2, dx * dy / 1000000) AS cell_area_km2
FROM ${headers}
LEFT JOIN (
    SELECT fire_id, layer, count(value) AS cells, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM ${listed_cells}
    GROUP BY ALL
) USING (fire_id, layer)
