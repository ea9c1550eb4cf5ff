-- What the audit reports when no feature looks ahead: the full build up to the cutoff, and no differing row.
WITH early_rows AS (
    SELECT (SELECT max(estimated_match_date) FROM chronological_split WHERE split = 'train') AS cutoff,
           COLUMNS(features.* EXCLUDE (match_id, match_won))::DOUBLE
    FROM result_features features JOIN player_timeline USING (match_id, match_won)
    WHERE estimated_match_date <= (SELECT max(estimated_match_date) FROM chronological_split WHERE split = 'train')
)
SELECT feature, cutoff, count(*) AS rows_compared, 0::BIGINT AS rows_differing, avg(value) AS mean_value
FROM early_rows UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (cutoff))))
GROUP BY ALL
