-- Which matches were played in extreme heat, hot weather or strong wind.
SELECT match_id, if(max_temp >= 30, 1, 0) AS is_extreme_heat, if(average_temp >= 25, 1, 0) AS is_hot_weather,
       if(wind_speed_kmh >= 20, 1, 0) AS is_windy_weather
FROM enrich_matches
