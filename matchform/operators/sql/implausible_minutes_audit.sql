-- Matches that took over three times the median length of those with the same number of sets.
SELECT match_id, tourney_id, score, total_sets_played, minutes,
       median(minutes::DOUBLE) OVER (PARTITION BY total_sets_played) AS median_minutes
FROM typed_matches JOIN score_breakdown USING (match_id)
WHERE minutes > 0 AND total_sets_played > 0
QUALIFY minutes > 3 * median_minutes
