-- Main-draw wins in the tournament the player came from, up to the row before arriving at this one.
WITH arrivals AS (
    SELECT player, tourney_id, min(history_position) AS first_position FROM player_timeline GROUP BY ALL
),
wins_before AS (
    SELECT arrivals.player, arrivals.tourney_id, count(*) AS wins
    FROM arrivals
    JOIN player_timeline previous
        ON previous.player = arrivals.player AND previous.history_position = first_position - 1
    JOIN player_timeline win ON win.player = previous.player AND win.tourney_id = previous.tourney_id
    WHERE win.history_position < first_position AND win.match_won = 1 AND win.round_num >= 4
    GROUP BY ALL
)
SELECT match_id, match_won, player, tourney_id, coalesce(wins, 0) AS main_draw_wins_last_tournament
FROM player_timeline LEFT JOIN wins_before USING (player, tourney_id)
