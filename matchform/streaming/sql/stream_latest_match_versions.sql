-- The last record received for every match.
SELECT match_id, tourney_id, match_num, round, winner_name, loser_name, score, minutes,
       count(*) OVER same_match AS deliveries
FROM identified_matches
WINDOW same_match AS (PARTITION BY tourney_id, match_num, round, players)
QUALIFY row_number() OVER (same_match ORDER BY received_at DESC, match_id DESC) = 1
