-- All cleaned matches numbered from 0 in playing order.
SELECT match_id, estimated_match_date, round_num,
       row_number() OVER (ORDER BY estimated_match_date, round_num, match_id) - 1 AS match_row_id
FROM clean_matches
