-- Season match count, win rate and winning streak on the surface of the match.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player, surface ORDER BY history_position) AS number,
           row_number() OVER (PARTITION BY player, surface, match_year ORDER BY history_position) AS number_in_season
    FROM player_timeline
    WHERE player IS NOT NULL AND surface IS NOT NULL
),
form AS (
    SELECT match_id, match_won, number_in_season - 1 AS season_matches, avg(match_won) OVER earlier AS win_rate,
           number - 1 - coalesce(max(number) FILTER (match_won = 0) OVER earlier, 0) AS streak
    FROM numbered
    WINDOW earlier AS (PARTITION BY player, surface ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT match_id, match_won, player, coalesce(season_matches, 0) AS matches_on_surface_this_season,
       coalesce(win_rate, 0.5) AS surface_win_pct, coalesce(streak, 0) AS surface_win_streak
FROM player_timeline LEFT JOIN form USING (match_id, match_won)
