SELECT latitude, longitude,
       max(accum_6h_mm) AS peak_6h_mm, max(accum_24h_mm) AS peak_24h_mm, max(accum_72h_mm) AS peak_72h_mm,
       first(valid_time ORDER BY accum_24h_mm DESC, valid_time) FILTER (accum_24h_mm IS NOT NULL) AS peak_24h_end
FROM ${rain_rolling_totals}
GROUP BY ALL
