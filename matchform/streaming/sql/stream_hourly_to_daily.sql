-- Daily station weather with its hot and windy hours.
SELECT station_id, time::DATE AS weather_date, count(*) AS readings, avg(temp) AS temp, max(temp) AS tmax,
       avg(wspd) AS wspd, count(*) FILTER (temp >= 30) AS hot_hours, count(*) FILTER (wspd >= 20) AS windy_hours
FROM current_hourly_readings
GROUP BY ALL
