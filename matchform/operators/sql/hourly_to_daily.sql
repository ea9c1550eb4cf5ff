-- Hourly station readings rolled up to days.
SELECT station_id, time::DATE AS weather_date, count(*) AS readings, avg(temp) AS temp, max(temp) AS tmax,
       avg(wspd) AS wspd
FROM current_hourly_readings
GROUP BY ALL
