SELECT DISTINCT latitude, longitude, valid_time, valid_time::DATE AS rain_date,
       if(isfinite(tp), tp::DOUBLE * 1000, NULL) AS precip_mm_h
FROM rain_hours
