WITH winners AS (
    SELECT * FROM rain_revisions
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, valid_time ORDER BY revised_at DESC) = 1
)
SELECT latitude, longitude, valid_time,
       CASE WHEN revised_at IS NULL THEN delivered.precip_mm_h WHEN isfinite(tp) THEN tp::DOUBLE * 1000 END AS precip_mm_h,
       revised_at,
       CASE WHEN revised_at IS NULL THEN 'kept' WHEN rain_date IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM ${rain_ingest} AS delivered FULL JOIN winners USING (latitude, longitude, valid_time)
