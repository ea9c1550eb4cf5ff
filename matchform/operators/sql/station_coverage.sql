-- How many days of weather each listed city's station delivered.
SELECT target_city, station_id, resolution, count(weather_date) AS days,
       count(average_temp + max_temp + wind_speed_kmh) AS complete_days, min(weather_date) AS first_day,
       max(weather_date) AS last_day, if(count(weather_date) > 0, 'retrieved', 'empty') AS status
FROM city_stations LEFT JOIN build_city_weather USING (target_city)
GROUP BY target_city, station_id, resolution
