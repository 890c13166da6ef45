WITH wet AS (
    SELECT *, lag(valid_time) OVER point IS DISTINCT FROM valid_time - INTERVAL 1 HOUR AS starts_spell
    FROM ${rain_rolling_totals}
    WHERE accum_24h_mm >= 25
    WINDOW point AS (PARTITION BY latitude, longitude ORDER BY valid_time)
)
SELECT latitude, longitude, min(valid_time) AS spell_start, max(valid_time) AS spell_end,
       count(*)::INTEGER AS spell_hours, max(accum_24h_mm) AS peak_24h_mm
FROM (SELECT *, sum(starts_spell::INTEGER) OVER (PARTITION BY latitude, longitude ORDER BY valid_time) AS spell FROM wet)
GROUP BY latitude, longitude, spell
