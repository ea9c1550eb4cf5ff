-- Daily weather per city over the span of the match log.
SELECT *
FROM city_weather_of_all_dates
WHERE weather_date BETWEEN (SELECT min(clean_tourney_date) FROM typed_matches)
                       AND (SELECT max(clean_tourney_date) FROM typed_matches)
