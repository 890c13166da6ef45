SELECT latitude, longitude, max(valid_time) AS latest_time, last(accum_24h_mm ORDER BY valid_time) AS latest_24h_mm,
       max(accum_6h_mm) AS peak_6h_mm, max(accum_24h_mm) AS peak_24h_mm, max(accum_72h_mm) AS peak_72h_mm
FROM ${rain_rolling_totals}
GROUP BY ALL
