-- Main-draw matches, upsets and late reports per week and surface.
SELECT date_trunc('week', estimated_match_date)::DATE AS week_start, played.surface, count(*) AS matches,
       count(*) FILTER (played.winner_rank > played.loser_rank) AS upsets,
       count(*) FILTER (received_at::DATE - estimated_match_date > 14) AS late_matches, upsets / matches AS upset_rate
FROM clean_matches played JOIN match_log USING (match_id)
WHERE round_num >= 4
GROUP BY week_start, played.surface
