-- The feature rows of the player with the most titles.
SELECT *
FROM build_player_features
WHERE player = (SELECT player FROM player_timeline WHERE round_num = 11 AND player IS NOT NULL
                GROUP BY player ORDER BY count(*) DESC, player LIMIT 1)
