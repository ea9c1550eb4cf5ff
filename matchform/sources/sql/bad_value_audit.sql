-- The raw values that parsing turns into nulls.
WITH lost AS (
    SELECT match_id,
           CASE WHEN typed.clean_tourney_date IS NULL THEN raw.tourney_date END AS tourney_date,
           CASE WHEN typed.draw_size IS NULL THEN raw.draw_size END AS draw_size,
           CASE WHEN typed.match_num IS NULL THEN raw.match_num END AS match_num,
           CASE WHEN typed.best_of IS NULL THEN raw.best_of END AS best_of,
           CASE WHEN typed.minutes IS NULL THEN raw.minutes END AS minutes,
           CASE WHEN typed.winner_rank IS NULL THEN raw.winner_rank END AS winner_rank,
           CASE WHEN typed.loser_rank IS NULL THEN raw.loser_rank END AS loser_rank
    FROM match_log raw JOIN typed_matches typed USING (match_id)
)
SELECT column_name, raw_value, count(*) AS occurrences, min(match_id) AS first_match_id
FROM lost UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (match_id))))
GROUP BY ALL
