-- The master list combined from the match files.
SELECT * EXCLUDE (received_at, line_number) FROM match_file_records
