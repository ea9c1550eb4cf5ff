-- Every player's career by season.
SELECT player, match_year, count(*) AS matches, sum(match_won)::BIGINT AS wins,
       count(*) FILTER (round_num = 11) AS titles, sum(injury_loss)::BIGINT AS injury_losses,
       count(DISTINCT tourney_id) AS tournaments, sum(minutes)::BIGINT AS minutes_played, min(rank) AS best_rank,
       arg_max(rank, history_position) FILTER (rank IS NOT NULL) AS closing_rank
FROM player_timeline
WHERE player IS NOT NULL
GROUP BY ALL
