-- The nearest listed city, within two edits, for each outdoor venue that has no station.
WITH unmatched AS (
    SELECT target_city AS unmatched_name, count(*) AS matches
    FROM tournament_cities JOIN match_log USING (match_id)
    WHERE indoor = 'O' AND target_city IS NOT NULL AND target_city NOT IN (SELECT target_city FROM city_stations)
    GROUP BY ALL
)
SELECT unmatched_name, matches, target_city AS suggested_city, distance::INTEGER AS distance
FROM unmatched
LEFT JOIN (
    -- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
    SELECT unmatched_name, target_city,
           string_split(lower(trim(unmatched_name, ' ')), '') AS name_letters,
           string_split(lower(trim(target_city, ' ')), '') AS city_letters,
           list_sort(list_distinct(name_letters || city_letters)) AS alphabet,
           levenshtein(
               array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_letters IF letter <> ''], ''),
               array_to_string([chr(list_position(alphabet, letter)) FOR letter IN city_letters IF letter <> ''], '')
           ) AS distance
    FROM unmatched
    JOIN city_stations ON abs(length(trim(unmatched_name, ' ')) - length(trim(target_city, ' '))) <= 2
    WHERE distance <= 2
) USING (unmatched_name)
QUALIFY row_number() OVER (PARTITION BY unmatched_name ORDER BY distance, target_city) = 1
