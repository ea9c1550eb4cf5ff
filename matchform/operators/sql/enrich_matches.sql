-- Every match with its city, day and outdoor weather: the day's own, else the mean of that month of the year.
WITH chosen AS (
    SELECT match_id,
           round(coalesce(any_value(COLUMNS('_temp$|_kmh$')) FILTER (weather_date = estimated_match_date),
                          avg(COLUMNS('_temp$|_kmh$')))::DECIMAL(38, 10), 1)::DOUBLE
    FROM located_matches JOIN build_city_weather USING (target_city)
    WHERE indoor = 'O' AND month(weather_date) = month(estimated_match_date)
    GROUP BY match_id
)
SELECT * FROM located_matches LEFT JOIN chosen USING (match_id)
