-- The runs of days in the span of the log for which a city has no temperature.
WITH calendar AS (
    SELECT target_city,
           unnest(generate_series((SELECT min(clean_tourney_date) FROM typed_matches),
                                  (SELECT max(clean_tourney_date) FROM typed_matches),
                                  INTERVAL 1 DAY))::DATE AS weather_date
    FROM city_stations
),
gaps AS (
    SELECT target_city, weather_date,
           weather_date - (row_number() OVER (PARTITION BY target_city ORDER BY weather_date))::INTEGER AS run
    FROM calendar LEFT JOIN build_city_weather USING (target_city, weather_date)
    WHERE average_temp IS NULL
)
SELECT target_city, min(weather_date) AS gap_start, max(weather_date) AS gap_end, count(*)::INTEGER AS gap_days
FROM gaps
GROUP BY target_city, run
