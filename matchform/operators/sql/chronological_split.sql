-- The oldest 80% of the main-draw matches train, and the rest test.
SELECT match_id, estimated_match_date,
       if(row_number() OVER (ORDER BY estimated_match_date, round_num, match_id) <= 4 * count(*) OVER () // 5,
          'train', 'test') AS split
FROM clean_matches
WHERE round_num >= 4
