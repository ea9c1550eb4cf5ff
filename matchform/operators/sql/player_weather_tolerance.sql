-- Each player's record with and without each weather condition.
SELECT player, condition, count(*) FILTER (holds) AS matches_in, count(*) FILTER (holds AND match_won = 1) AS wins_in,
       count(*) FILTER (NOT holds) AS matches_out, count(*) FILTER (NOT holds AND match_won = 1) AS wins_out,
       avg(match_won) FILTER (holds) AS win_rate_in, avg(match_won) FILTER (NOT holds) AS win_rate_out
FROM player_timeline JOIN match_conditions USING (match_id)
WHERE player IS NOT NULL AND holds IS NOT NULL
GROUP BY ALL
