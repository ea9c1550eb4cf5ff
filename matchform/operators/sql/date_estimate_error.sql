-- The error of the date estimate in the season whose true match days are known.
WITH known AS (
    SELECT draw_size, round, round_num, match_num, clean_tourney_date AS true_day,
           min(clean_tourney_date) FILTER (round_num >= 4) OVER (PARTITION BY typed.tourney_id) AS first_day,
           CASE draw_size WHEN 128 THEN 14 WHEN 96 THEN 12 ELSE 7 END AS days_of_play
    FROM clean_matches JOIN typed_matches typed USING (match_id)
    WHERE typed.tourney_id IS NOT NULL AND year(clean_tourney_date) = 2026
), estimates AS (
    SELECT *, CASE WHEN round IN ('Q1', 'Q2', 'Q3') THEN list_position(['Q1', 'Q2', 'Q3'], round) - 3
                   WHEN draw_size <= 1 OR match_num IS NULL THEN 0
                   WHEN draw_size IS NULL THEN 6
                   ELSE least(floor(match_num / (draw_size - 1.0)::DOUBLE * days_of_play), days_of_play - 1)
              END AS days, days - (true_day - first_day) AS error
    FROM known
)
SELECT draw_size, round_num, count(*) AS matches, count(*) FILTER (error < 0) AS too_early,
       count(*) FILTER (error = 0) AS on_day, count(*) FILTER (error > 0) AS too_late,
       avg(abs(error)) AS mean_absolute_error, max(abs(error))::INTEGER AS max_absolute_error
FROM estimates
WHERE days BETWEEN DATE '0001-01-01' - first_day AND DATE '9999-12-31' - first_day
GROUP BY draw_size, round_num
