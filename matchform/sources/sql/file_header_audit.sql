-- Per delivered file: whether it is read, how its header deviates and how many records it yields.
WITH read_files AS (
    SELECT file_name, header,
           ['tourney_id', 'tourney_name', 'tourney_date', 'surface', 'indoor', 'draw_size', 'match_num', 'round',
            'best_of', 'score', 'minutes', 'winner_name', 'loser_name', 'winner_rank', 'loser_rank', 'winner_age',
            'loser_age', 'winner_hand', 'loser_hand', 'winner_ioc', 'loser_ioc'] AS expected,
           count(*) FILTER (line_number > 1 AND len(fields) <= len(header)) AS accepted_records,
           count(*) FILTER (len(fields) > len(header)) AS rejected_records
    FROM match_file_lines
    GROUP BY file_name, header
)
SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.csv' OR file_name ILIKE '%combined%' OR file_name ILIKE '%final%' THEN 'skipped'
            WHEN header IS NULL THEN 'empty'
            ELSE 'read' END AS status,
       array_to_string(list_sort([name FOR name IN expected IF name NOT IN header]), ',') AS missing_columns,
       array_to_string(list_sort(list_distinct([name FOR name IN header IF name NOT IN expected])), ',')
           AS extra_columns,
       accepted_records, rejected_records
FROM match_files LEFT JOIN read_files USING (file_name)
