-- Days since the player last lost by retirement or walkover.
SELECT match_id, match_won, player,
       max(estimated_match_date) FILTER (injury_loss = 1 AND player IS NOT NULL) OVER earlier AS last_injury_date,
       coalesce(estimated_match_date - last_injury_date, 9999)::INTEGER AS days_since_last_injury
FROM player_timeline
WINDOW earlier AS (PARTITION BY player ORDER BY history_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
