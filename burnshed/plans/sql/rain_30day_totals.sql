SELECT latitude, longitude, rain_date, day_mm,
       sum(day_mm) OVER thirty_days AS accum_30d_mm,
       (sum(valid_hours) OVER thirty_days)::INTEGER AS valid_hours
FROM ${rain_per_day}
WINDOW thirty_days AS (PARTITION BY latitude, longitude ORDER BY rain_date RANGE INTERVAL 29 DAYS PRECEDING)
