-- The span for which weather is built, and the outdoor matches outside it.
WITH matches AS (
    SELECT min(clean_tourney_date) OVER () AS span_start, max(clean_tourney_date) OVER () AS span_end,
           CASE WHEN indoor = 'O' THEN estimated_match_date END AS played_on
    FROM estimated_match_dates JOIN match_log USING (match_id)
)
SELECT min(span_start) AS first_start, max(span_end) AS last_start, min(played_on) AS first_match_day,
       max(played_on) AS last_match_day, count(played_on) AS outdoor_matches,
       count(*) FILTER (played_on < span_start) AS before_span, count(*) FILTER (played_on > span_end) AS after_span
FROM matches
