-- The last version of every match in the log and the files together.
WITH versions AS (
    SELECT * EXCLUDE (match_id, clean_tourney_date), match_id AS sequence FROM identified_matches
    UNION ALL BY NAME
    SELECT * RENAME (file_name AS source_file, line_number AS sequence), list_sort([winner_name, loser_name]) AS players
    FROM match_file_records
)
SELECT * EXCLUDE (received_at, players, sequence),
       CASE WHEN source_file IS NULL THEN 'kept'
            WHEN bool_or(source_file IS NULL) OVER same_match THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
WINDOW same_match AS (PARTITION BY tourney_id, match_num, round, players)
QUALIFY row_number() OVER (same_match ORDER BY received_at DESC, source_file DESC NULLS LAST, sequence DESC) = 1
