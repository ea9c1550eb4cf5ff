-- A winner's and a loser's row per match, numbered within each player's history.
WITH sides AS (
    SELECT match_id, 1 AS match_won, winner_name AS player, loser_name AS opponent, estimated_match_date, match_year,
           tourney_id, surface, if(round_num = 10, 11, round_num) AS round_num, minutes,
           nullif(winner_rank, 2000) AS rank, loser_rank AS opponent_rank, winner_age AS age, loser_age AS opponent_age,
           loser_hand AS opponent_hand, winner_ioc AS player_ioc, winner_sets_dropped AS sets_dropped_this_match,
           0 AS injury_loss
    FROM clean_matches
    UNION ALL
    SELECT match_id, 0, loser_name, winner_name, estimated_match_date, match_year, tourney_id, surface, round_num,
           minutes, nullif(loser_rank, 2000), winner_rank, loser_age, winner_age, winner_hand, loser_ioc,
           loser_sets_dropped, retirement_or_wo::INTEGER
    FROM clean_matches
)
SELECT *, CASE WHEN player IS NOT NULL THEN row_number() OVER history END AS history_position
FROM sides
WINDOW history AS (PARTITION BY player ORDER BY estimated_match_date, least(round_num, 10), match_id, match_won)
