-- Per city and measure, where the weather of outdoor matches came from.
WITH measures AS (
    SELECT played.target_city, unnest(['average_temp', 'max_temp', 'wind_speed_kmh']) AS measure,
           unnest([played.average_temp, played.max_temp, played.wind_speed_kmh]) AS used,
           unnest([weather.average_temp, weather.max_temp, weather.wind_speed_kmh]) AS seen
    FROM enrich_matches played
    LEFT JOIN build_city_weather weather
        ON weather.target_city = played.target_city AND weather_date = estimated_match_date
    WHERE indoor = 'O'
)
SELECT target_city, measure, count(*) AS matches, count(seen) AS observed,
       count(used) FILTER (seen IS NULL) AS imputed, count(*) FILTER (used IS NULL) AS missing
FROM measures
GROUP BY ALL
