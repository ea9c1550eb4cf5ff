-- The record of every two players who met more than once.
WITH meetings AS (
    SELECT *, least(winner_name, loser_name) AS player_a, greatest(winner_name, loser_name) AS player_b
    FROM clean_matches
    WHERE winner_name <> loser_name
)
SELECT player_a, player_b, count(*) AS meetings, count(*) FILTER (winner_name = player_a) AS wins_a,
       count(*) FILTER (winner_name = player_b) AS wins_b, min(estimated_match_date) AS first_meeting,
       max(estimated_match_date) AS last_meeting,
       last(winner_name ORDER BY estimated_match_date, round_num, match_id) AS last_winner
FROM meetings
GROUP BY ALL
HAVING count(*) > 1
