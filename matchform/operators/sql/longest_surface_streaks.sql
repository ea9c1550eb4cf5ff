-- Each player's longest run of wins on each surface.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player, surface ORDER BY history_position) AS number,
           number - row_number() OVER (PARTITION BY player, surface, match_won ORDER BY history_position) AS run,
           count(*) OVER (PARTITION BY player, surface) AS last_number
    FROM player_timeline
    WHERE player IS NOT NULL AND surface IS NOT NULL
)
SELECT player, surface, count(*) AS streak, min(estimated_match_date) AS start_date,
       max(estimated_match_date) AS end_date, bool_or(number = last_number) AS still_running
FROM numbered
WHERE match_won = 1
GROUP BY player, surface, run
QUALIFY row_number() OVER (PARTITION BY player, surface ORDER BY count(*) DESC, min(number)) = 1
