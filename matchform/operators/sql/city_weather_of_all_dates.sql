-- Daily weather per listed city, from the readings of its station at its own resolution.
SELECT target_city, weather_date, temp AS average_temp, tmax AS max_temp, wspd AS wind_speed_kmh
FROM city_stations JOIN upsert_daily_readings USING (station_id)
WHERE resolution <> 'hourly'
UNION ALL
SELECT target_city, weather_date, temp, tmax, wspd
FROM city_stations JOIN hourly_to_daily USING (station_id)
WHERE resolution = 'hourly'
