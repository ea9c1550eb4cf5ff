-- The city that each outdoor tournament name was mapped to.
SELECT cities.tourney_name, target_city, count(*) AS matches
FROM tournament_cities cities JOIN match_log USING (match_id)
WHERE indoor = 'O'
GROUP BY ALL
