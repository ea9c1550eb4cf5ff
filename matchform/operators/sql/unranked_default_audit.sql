-- Per season, the upsets with unranked players as rank 2000 and as rank 0.
WITH labels AS (
    SELECT match_year, 2000 IN (winner_rank, loser_rank) AS has_unranked, winner_rank > loser_rank AS is_upset,
           coalesce(nullif(winner_rank, 2000), 0) > coalesce(nullif(loser_rank, 2000), 0) AS is_upset_with_zero
    FROM clean_matches
    WHERE round_num >= 4
)
SELECT match_year, count(*) AS matches, count(*) FILTER (has_unranked) AS with_unranked_player,
       count(*) FILTER (is_upset) AS upsets, count(*) FILTER (is_upset_with_zero) AS upsets_with_rank_zero,
       count(*) FILTER (is_upset <> is_upset_with_zero) AS relabelled
FROM labels
GROUP BY ALL
