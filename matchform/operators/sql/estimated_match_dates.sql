-- The estimated day of each match.
WITH offsets AS (
    SELECT match_id, clean_tourney_date,
           CASE draw_size WHEN 128 THEN 14 WHEN 96 THEN 12 ELSE 7 END AS days_of_play,
           CASE WHEN year(clean_tourney_date) = 2026 THEN 0
                WHEN round IN ('Q1', 'Q2', 'Q3') THEN list_position(['Q1', 'Q2', 'Q3'], round) - 3
                WHEN draw_size <= 1 OR match_num IS NULL THEN 0
                WHEN draw_size IS NULL THEN 6
                ELSE least(floor(match_num / (draw_size - 1.0)::DOUBLE * days_of_play), days_of_play - 1)
           END AS days
    FROM typed_matches
)
SELECT match_id, clean_tourney_date,
       CASE WHEN days BETWEEN DATE '0001-01-01' - clean_tourney_date AND DATE '9999-12-31' - clean_tourney_date
            THEN clean_tourney_date + days::INTEGER END AS estimated_match_date,
       year(estimated_match_date)::INTEGER AS match_year, month(estimated_match_date)::INTEGER AS match_month
FROM offsets
