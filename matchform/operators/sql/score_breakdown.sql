-- Retirements, walkovers and sets dropped, from the score text.
WITH scores AS (
    SELECT match_id, coalesce(score, '') AS score, trunc((coalesce(best_of, 3)::BIGINT + 1) / 2)::INTEGER AS needed
    FROM typed_matches
)
SELECT match_id, contains(score, 'W/O') AS is_walkover, is_walkover OR contains(score, 'RET') AS retirement_or_wo,
       (len(string_split(score, '-')) - 1)::INTEGER AS total_sets_played,
       if(is_walkover, 0, greatest(total_sets_played - needed, 0)) AS winner_sets_dropped,
       if(is_walkover, 0, needed) AS loser_sets_dropped
FROM scores
