-- Minutes, sets dropped and best win earlier in the same tournament.
WITH rows AS (SELECT *, player IS NOT NULL AND tourney_id IS NOT NULL AS known FROM player_timeline)
SELECT match_id, match_won, player,
       coalesce(sum(minutes) FILTER (known) OVER earlier, 0)::BIGINT AS time_on_court_this_tournament,
       coalesce(sum(sets_dropped_this_match) FILTER (known) OVER earlier, 0)::BIGINT AS sets_dropped_this_tournament,
       coalesce(min(opponent_rank) FILTER (known AND match_won = 1) OVER earlier, 2000) AS best_win_this_tournament,
       CASE WHEN match_won = 1 THEN opponent_rank END AS beaten_opponent_rank
FROM rows
WINDOW earlier AS (PARTITION BY player, tourney_id
                   ORDER BY history_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
