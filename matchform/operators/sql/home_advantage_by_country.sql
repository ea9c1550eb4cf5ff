-- Each country's record at home and abroad.
SELECT player_ioc, count(*) FILTER (is_home_ground = 1) AS home_matches,
       count(*) FILTER (is_home_ground = 1 AND match_won = 1) AS home_wins,
       count(*) FILTER (is_home_ground = 0) AS away_matches,
       count(*) FILTER (is_home_ground = 0 AND match_won = 1) AS away_wins,
       avg(match_won) FILTER (is_home_ground = 1) AS home_win_rate,
       avg(match_won) FILTER (is_home_ground = 0) AS away_win_rate
FROM home_ground
WHERE player_ioc IS NOT NULL AND tourney_ioc IS NOT NULL
GROUP BY ALL
