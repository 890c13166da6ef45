-- Every cell of every layer that has a row and lies on its grid. A void has a null value.
WITH delivered AS (
    SELECT fire_id, 'dem' AS layer, row_idx, col_idx, elevation AS raw FROM dem_cells
    UNION
    SELECT fire_id, 'dnbr', row_idx, col_idx, dnbr FROM burn_cells
    UNION
    SELECT fire_id, layer, (32 * tile_row + slot // 32)::INTEGER, (32 * tile_col + slot % 32)::INTEGER, pixel
    FROM (SELECT * EXCLUDE (pixels), unnest(pixels) AS pixel, unnest(range(len(pixels))) AS slot FROM band_tiles)
)
SELECT headers.*, row_idx, col_idx,
       x0 + (col_idx + 0.5::DOUBLE) * dx AS x,
       y0 - (row_idx + 0.5::DOUBLE) * dy AS y,
       if(isfinite(raw) AND raw IS DISTINCT FROM nodata, raw::DOUBLE, NULL) AS value
FROM delivered JOIN ${headers} AS headers USING (fire_id, layer)
WHERE row_idx BETWEEN 0 AND height - 1 AND col_idx BETWEEN 0 AND width - 1
