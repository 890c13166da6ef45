SELECT * EXCLUDE (rain_date)
FROM ${rain_ingest}
WHERE valid_time >= TIMESTAMP '2023-12-24 06:00:00' AND rain_date <= DATE '2024-01-10'
  AND longitude BETWEEN -121.5 AND -117.96875 AND latitude BETWEEN 40.5 AND 42
