-- Mean weather per city and month of the year.
SELECT target_city, month(weather_date)::INTEGER AS weather_month, count(*) AS days,
       avg(average_temp) AS fallback_avg_temp, avg(max_temp) AS fallback_max_temp, avg(wind_speed_kmh) AS fallback_wspd
FROM build_city_weather
GROUP BY ALL
