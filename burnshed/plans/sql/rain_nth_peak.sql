WITH totals AS (
    SELECT latitude, longitude, date_diff('hour', valid_time, max(valid_time) OVER ()) AS age,
           if(count(precip_mm_h) OVER one_day = 24, sum(precip_mm_h) OVER one_day, NULL) AS total
    FROM ${rain_ingest}
    WINDOW one_day AS (PARTITION BY latitude, longitude ORDER BY valid_time RANGE INTERVAL 23 HOURS PRECEDING)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY total DESC NULLS LAST) AS place FROM totals)
SELECT latitude, longitude, top_n,
       max(total) FILTER (place = top_n) AS peak_24h_mm,
       max(total) FILTER (age = top_n - 1) AS latest_24h_mm
FROM (SELECT *, unnest([1, 2, 3]) AS top_n FROM ranked)
GROUP BY latitude, longitude, top_n
