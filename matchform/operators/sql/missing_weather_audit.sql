-- Outdoor tournament days that lack a weather measure.
SELECT tourney_name, target_city, estimated_match_date, COLUMNS('_temp$|_kmh$')
FROM enrich_matches
WHERE indoor = 'O' AND average_temp + max_temp + wind_speed_kmh IS NULL
GROUP BY ALL
