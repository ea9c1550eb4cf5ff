-- The five enriched matches with the lowest ids.
SELECT * FROM enrich_matches ORDER BY match_id LIMIT 5
