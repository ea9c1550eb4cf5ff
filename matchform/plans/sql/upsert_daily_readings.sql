-- The last fetch of every station and day.
SELECT station_id, time AS weather_date, CASE WHEN isfinite(temp) THEN temp END AS temp,
       CASE WHEN isfinite(tmax) THEN tmax END AS tmax, CASE WHEN isfinite(wspd) THEN wspd END AS wspd,
       fetched_at::DATE AS fetched_on
FROM station_daily
QUALIFY row_number() OVER (PARTITION BY station_id, time ORDER BY fetched_at DESC) = 1
