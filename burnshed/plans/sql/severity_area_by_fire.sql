WITH cells AS ${severity_class},
coded AS (
    SELECT fire_id, 'standard' AS scheme, severity_code FROM cells WHERE dnbr IS NOT NULL
    UNION ALL
    SELECT fire_id, 'gap_free',
           CASE WHEN dnbr < 100 THEN 0 WHEN dnbr < 270 THEN 1 WHEN dnbr < 440 THEN 2 WHEN dnbr < 660 THEN 3 ELSE 4 END::TINYINT
    FROM cells WHERE dnbr IS NOT NULL
),
counted AS (SELECT fire_id, scheme, severity_code, count(*) AS cell_count FROM coded GROUP BY ALL)
SELECT counted.*,
       cell_count * if(crs = 'EPSG:4326', (dx * 111) ** 2, dx * dy / 1000000) AS area_km2,
       100 * cell_count / sum(cell_count) OVER (PARTITION BY fire_id, scheme) AS pct_of_valid
FROM counted JOIN ${headers} USING (fire_id)
WHERE layer = 'dnbr'
