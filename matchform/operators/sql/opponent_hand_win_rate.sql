-- The earlier win rate against opponents of the same handedness.
SELECT match_id, match_won, player, opponent_hand,
       coalesce(avg(match_won) FILTER (player IS NOT NULL AND opponent_hand IS NOT NULL) OVER earlier, 0.5)
           AS win_pct_against_opponent_hand
FROM player_timeline
WINDOW earlier AS (PARTITION BY player, opponent_hand
                   ORDER BY history_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
