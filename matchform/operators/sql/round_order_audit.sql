-- Tournament rounds with matches dated before the last day of the earlier rounds.
WITH knockout AS (
    SELECT played.tourney_id, round_num, estimated_match_date
    FROM clean_matches played JOIN match_log USING (match_id)
    WHERE round_num > 1 OR round = 'Q1'
),
compared AS (
    SELECT *, (SELECT max(estimated_match_date) FROM knockout earlier
               WHERE earlier.tourney_id = this.tourney_id AND earlier.round_num < this.round_num) AS earlier_rounds_end
    FROM knockout this
)
SELECT tourney_id, round_num, earlier_rounds_end, min(estimated_match_date) AS round_start, count(*) AS matches,
       count(*) FILTER (estimated_match_date < earlier_rounds_end) AS early_matches
FROM compared
GROUP BY ALL
HAVING early_matches > 0
