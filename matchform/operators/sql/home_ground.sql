-- Which players compete in their own country.
SELECT match_id, match_won, player, player_ioc, target_city, tourney_ioc,
       if(player_ioc = tourney_ioc, 1, 0) AS is_home_ground
FROM player_timeline JOIN tournament_cities USING (match_id) LEFT JOIN host_countries USING (target_city)
