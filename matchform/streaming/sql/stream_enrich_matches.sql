-- Every match with its city, day, outdoor weather and flags, from the readings of all dates.
WITH chosen AS (
    SELECT match_id,
           round(coalesce(any_value(COLUMNS('_temp$|_kmh$')) FILTER (weather_date = estimated_match_date),
                          avg(COLUMNS('_temp$|_kmh$')))::DECIMAL(38, 10), 1)::DOUBLE
    FROM located_matches JOIN city_weather_of_all_dates USING (target_city)
    WHERE indoor = 'O' AND month(weather_date) = month(estimated_match_date)
    GROUP BY match_id
)
SELECT match_id, target_city, estimated_match_date, average_temp, max_temp, wind_speed_kmh,
       if(max_temp >= 30, 1, 0) AS is_extreme_heat, if(average_temp >= 25, 1, 0) AS is_hot_weather,
       if(wind_speed_kmh >= 20, 1, 0) AS is_windy_weather
FROM located_matches LEFT JOIN chosen USING (match_id)
