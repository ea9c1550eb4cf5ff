-- Earlier meetings with, and wins against, the same opponent.
WITH records AS (
    SELECT match_id, match_won, player, opponent,
           count(player || opponent) FILTER (match_won = 1) OVER earlier AS h2h_wins,
           count(player || opponent) OVER earlier AS h2h_total_matches
    FROM player_timeline
    WINDOW earlier AS (PARTITION BY player, opponent
                       ORDER BY history_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, if(h2h_total_matches = 0, 0.5, h2h_wins / h2h_total_matches) AS h2h_win_pct FROM records
