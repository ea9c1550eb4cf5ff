-- The last fetch of every station and hour.
SELECT station_id, time, CASE WHEN isfinite(temp) THEN temp END AS temp, CASE WHEN isfinite(wspd) THEN wspd END AS wspd
FROM station_hourly
QUALIFY row_number() OVER (PARTITION BY station_id, time ORDER BY fetched_at DESC) = 1
