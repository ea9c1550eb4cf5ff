-- Each player's first matches of tournaments, after a change of surface and without one.
WITH openers AS (
    SELECT player, surface, match_won = 1 AS won,
           surface <> lag(surface) OVER (PARTITION BY player ORDER BY history_position) AS switched
    FROM player_timeline
    WHERE player IS NOT NULL AND surface IS NOT NULL AND tourney_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player, tourney_id ORDER BY history_position) = 1
)
SELECT player, surface, count(*) FILTER (switched) AS switched_matches,
       count(*) FILTER (switched AND won) AS switched_wins, count(*) FILTER (NOT switched) AS stayed_matches,
       count(*) FILTER (NOT switched AND won) AS stayed_wins,
       switched_wins / nullif(switched_matches, 0) AS switched_win_rate,
       stayed_wins / nullif(stayed_matches, 0) AS stayed_win_rate
FROM openers
WHERE switched IS NOT NULL
GROUP BY player, surface
