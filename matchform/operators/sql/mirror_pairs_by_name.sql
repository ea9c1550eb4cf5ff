-- Winner and loser rows paired by date, tournament, round and crossed names.
SELECT won.match_id AS winner_match_id, lost.match_id AS loser_match_id, estimated_match_date, won.tourney_id,
       round_num, won.player AS winner, lost.player AS loser,
       coalesce(won.rank, 0)::BIGINT - coalesce(lost.rank, 0) AS rank_edge
FROM player_timeline won JOIN player_timeline lost USING (estimated_match_date, round_num)
WHERE won.match_won = 1 AND lost.match_won = 0 AND round_num >= 4
  AND won.tourney_id IS NOT DISTINCT FROM lost.tourney_id
  AND won.player IS NOT DISTINCT FROM lost.opponent AND won.opponent IS NOT DISTINCT FROM lost.player
