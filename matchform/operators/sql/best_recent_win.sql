-- The best rank beaten in the 30 days before the match.
SELECT match_id, match_won, player, estimated_match_date,
       coalesce(min(opponent_rank) FILTER (match_won = 1 AND player IS NOT NULL) OVER recent, 2000)
           AS best_win_last_30_days
FROM player_timeline
WINDOW recent AS (PARTITION BY player ORDER BY estimated_match_date
                  RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
