-- Matches logged more than once.
SELECT min(match_id) AS first_match_id, max(match_id) AS last_match_id, tourney_id, match_num, round,
       count(*) AS copies,
       count(DISTINCT (tourney_name, tourney_date, surface, indoor, draw_size, best_of, score, minutes, winner_name,
                       loser_name, winner_rank, loser_rank, winner_age, loser_age, winner_hand, loser_hand,
                       winner_ioc, loser_ioc)) AS versions,
       count(DISTINCT [winner_name]) > 1 AS winner_disputed
FROM identified_matches
GROUP BY tourney_id, match_num, round, players
HAVING count(*) > 1
