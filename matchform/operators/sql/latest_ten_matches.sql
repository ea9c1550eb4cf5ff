-- Every player's ten most recent matches.
SELECT player, (row_number() OVER (PARTITION BY player ORDER BY history_position DESC))::INTEGER AS recency,
       match_id, match_won, estimated_match_date, opponent, surface, round_num, rank, opponent_rank
FROM player_timeline
WHERE player IS NOT NULL
QUALIFY recency <= 10
