-- The dated individual matches, with gaps filled and rounds numbered.
SELECT match_id, estimated_match_date, match_year, tourney_id, tourney_name, surface, indoor,
       coalesce(list_position(['Q1', 'Q2', 'Q3', 'R128', 'R64', 'R32', 'R16', 'QF', 'SF', 'F'], round), 1) AS round_num,
       coalesce(minutes, 0) AS minutes, winner_name, loser_name, coalesce(winner_rank, 2000) AS winner_rank,
       coalesce(loser_rank, 2000) AS loser_rank, winner_age, loser_age, winner_hand, loser_hand, winner_ioc, loser_ioc,
       retirement_or_wo, winner_sets_dropped, loser_sets_dropped
FROM typed_matches JOIN estimated_match_dates USING (match_id) JOIN score_breakdown USING (match_id)
WHERE estimated_match_date IS NOT NULL
  AND NOT contains(translate(coalesce(tourney_name, ''), 'DAVISCUP', 'daviscup'), 'davis cup')
