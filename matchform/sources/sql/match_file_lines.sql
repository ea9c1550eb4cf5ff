-- The fields of every non-empty line of the match files, beside those of the file's header, which is line 1.
WITH files AS (
    SELECT file_name, received_at,
           list_filter(
               [regexp_replace(line, '\r?\n$', '')
                FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*\n?')],
               lambda line: line <> ''
           ) AS lines
    FROM match_files
    WHERE file_name LIKE '%.csv' AND file_name NOT ILIKE '%combined%' AND file_name NOT ILIKE '%final%'
),
numbered AS (
    SELECT file_name, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM files
),
split AS (
    SELECT file_name, received_at, line_number,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM numbered
)
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY line_number) AS header FROM split
