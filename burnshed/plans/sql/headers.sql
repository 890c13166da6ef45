-- Raster headers with the default CRS filled in.
SELECT * REPLACE (coalesce(crs, if(layer = 'dem', 'EPSG:5070', 'EPSG:4326')) AS crs)
FROM raster_grids
