-- Row count, type and missing values of every column of the enriched matches.
WITH profile AS (
    SELECT {'type': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))} FROM enrich_matches
)
SELECT column_name,
       CASE facts.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(facts.type) END AS data_type,
       facts.total AS row_count, facts.total - facts.filled AS null_count
FROM profile UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
