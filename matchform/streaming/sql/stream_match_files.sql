-- Once every file has arrived, the stored list is the combined master list.
SELECT * FROM combine_match_files
