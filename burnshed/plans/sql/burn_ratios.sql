-- The burn ratio wherever a phase's two bands have a valid cell with the same centre.
WITH bands AS (SELECT *, split_part(layer, '_', 1) AS phase FROM ${listed_cells} WHERE value IS NOT NULL)
SELECT fire_id, phase, crs, x, y, nir.row_idx, nir.col_idx,
       greatest(-1, least(1, (nir.value - swir.value) / (nir.value + swir.value + 1e-10))) AS nbr
FROM (SELECT * FROM bands WHERE layer = phase || '_nir') AS nir
JOIN (SELECT * FROM bands WHERE layer = phase || '_swir') AS swir USING (fire_id, phase, crs, x, y)
