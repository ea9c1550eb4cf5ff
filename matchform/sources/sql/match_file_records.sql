-- The accepted records of the match files, aligned by header and typed, with their origin.
WITH aligned AS (
    SELECT file_name, received_at, line_number, [
        nullif(fields[list_position(header, name)], '')
        FOR name IN ['tourney_id', 'tourney_name', 'tourney_date', 'surface', 'indoor', 'draw_size', 'match_num',
                     'round', 'best_of', 'score', 'minutes', 'winner_name', 'loser_name', 'winner_rank', 'loser_rank',
                     'winner_age', 'loser_age', 'winner_hand', 'loser_hand', 'winner_ioc', 'loser_ioc']
    ] AS texts
    FROM match_file_lines
    WHERE line_number > 1 AND len(fields) <= len(header)
),
with_numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(trim(raw) AS DOUBLE))
             THEN try_cast(trim(raw) AS DOUBLE) END
        FOR raw IN texts
    ] AS numbers
    FROM aligned
),
with_integers AS (SELECT *, [try_cast(trunc(number) AS INTEGER) FOR number IN numbers] AS integers FROM with_numbers)
SELECT file_name, received_at, line_number, texts[1] AS tourney_id, texts[2] AS tourney_name,
       integers[3] AS tourney_date, texts[4] AS surface, texts[5] AS indoor, integers[6] AS draw_size,
       integers[7] AS match_num, texts[8] AS round, integers[9] AS best_of, texts[10] AS score,
       integers[11] AS minutes, texts[12] AS winner_name, texts[13] AS loser_name, integers[14] AS winner_rank,
       integers[15] AS loser_rank, numbers[16] AS winner_age, numbers[17] AS loser_age, texts[18] AS winner_hand,
       texts[19] AS loser_hand, texts[20] AS winner_ioc, texts[21] AS loser_ioc
FROM with_integers
