SELECT latitude, longitude, valid_time,
       sum(precip_mm_h) OVER (point RANGE INTERVAL 5 HOURS PRECEDING) AS accum_6h_mm,
       sum(precip_mm_h) OVER (point RANGE INTERVAL 23 HOURS PRECEDING) AS accum_24h_mm,
       sum(precip_mm_h) OVER (point RANGE INTERVAL 71 HOURS PRECEDING) AS accum_72h_mm
FROM ${rain_ingest}
WINDOW point AS (PARTITION BY latitude, longitude ORDER BY valid_time)
