-- The ten biggest completed upsets of each season on each surface.
SELECT match_year, surface,
       (row_number() OVER (PARTITION BY match_year, surface
                           ORDER BY winner_rank::BIGINT - loser_rank DESC, estimated_match_date, match_id))::INTEGER
           AS place,
       match_id, estimated_match_date, winner_name, loser_name, winner_rank, loser_rank,
       winner_rank::BIGINT - loser_rank AS rank_gap
FROM clean_matches
WHERE round_num >= 4 AND surface IS NOT NULL AND NOT retirement_or_wo AND winner_rank > loser_rank
  AND 2000 NOT IN (winner_rank, loser_rank)
QUALIFY place <= 10
