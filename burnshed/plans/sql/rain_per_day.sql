SELECT latitude, longitude, rain_date, count(*)::INTEGER AS listed_hours, count(precip_mm_h)::INTEGER AS valid_hours,
       sum(precip_mm_h) AS day_mm, max(precip_mm_h) AS max_mm_h
FROM ${rain_ingest}
GROUP BY ALL
