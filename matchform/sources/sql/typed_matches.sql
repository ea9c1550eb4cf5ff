-- The match log with typed columns. Bad numbers and dates are null.
WITH parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN try_cast(trunc(try_cast(trim(raw) AS DOUBLE)) AS INTEGER) END
        FOR raw IN [tourney_date, draw_size, match_num, best_of, minutes, winner_rank, loser_rank]
    ] AS numbers
    FROM match_log
)
SELECT match_id, tourney_id, tourney_name, numbers[1] AS tourney_date, surface, indoor, numbers[2] AS draw_size,
       numbers[3] AS match_num, round, numbers[4] AS best_of, score, numbers[5] AS minutes, winner_name, loser_name,
       numbers[6] AS winner_rank, numbers[7] AS loser_rank,
       CASE WHEN isfinite(winner_age) THEN winner_age END AS winner_age,
       CASE WHEN isfinite(loser_age) THEN loser_age END AS loser_age,
       winner_hand, loser_hand, winner_ioc, loser_ioc,
       CASE WHEN numbers[1] BETWEEN 10000000 AND 99999999
            THEN try_strptime(numbers[1]::VARCHAR, '%Y%m%d')::DATE END AS clean_tourney_date
FROM parsed
