-- Both players' form as of the morning of each scheduled match.
WITH sides AS (
    SELECT fixture_id, match_date, surface, unnest([1, 2]) AS side, unnest([p1_name, p2_name]) AS player,
           unnest([p2_name, p1_name]) AS opponent
    FROM scheduled_matches
)
SELECT fixture_id, side, sides.player, count(match_id) AS prior_matches,
       coalesce(min(match_date - estimated_match_date), 30)::INTEGER AS days_since_last_match,
       coalesce(arg_max(minutes, history_position), 0) AS time_on_court_last_match,
       coalesce(avg(match_won) FILTER (earlier.surface = sides.surface), 0.5) AS surface_win_pct,
       count(*) FILTER (earlier.opponent = sides.opponent AND match_won = 1) AS h2h_wins,
       count(*) FILTER (earlier.opponent = sides.opponent) AS h2h_total_matches,
       coalesce(min(opponent_rank) FILTER (match_won = 1 AND match_date - estimated_match_date <= 30), 2000)
           AS best_win_last_30_days
FROM sides LEFT JOIN player_timeline earlier ON earlier.player = sides.player AND estimated_match_date < match_date
GROUP BY fixture_id, side, sides.player
