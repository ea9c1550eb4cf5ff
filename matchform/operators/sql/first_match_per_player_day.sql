-- Each player's first match on every day they played.
SELECT player, estimated_match_date, match_id, match_won, opponent, round_num, rank,
       count(*) OVER (PARTITION BY player, estimated_match_date) AS rows_that_day
FROM player_timeline
QUALIFY row_number() OVER (PARTITION BY player, estimated_match_date
                           ORDER BY least(round_num, 10), match_id, match_won) = 1
