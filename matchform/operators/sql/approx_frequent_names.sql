-- The names found in at least 0.2% of the rows of the log.
WITH names AS (SELECT winner_name, loser_name, tourney_name FROM match_log)
SELECT column_name, name, count(*) AS estimated_rows, (SELECT count(*) FROM match_log) AS total_rows
FROM names UNPIVOT (name FOR column_name IN (winner_name, loser_name, tourney_name))
GROUP BY column_name, name
HAVING 500 * count(*) >= (SELECT count(*) FROM match_log)
