-- Each model feature's edge in the training and in the test matches.
WITH edges AS (SELECT split, COLUMNS('(.*)_edge') AS '\1' FROM match_pairs JOIN chronological_split USING (match_id))
SELECT split, feature, count(*) AS pairs, count(*) FILTER (edge > 1e-12) AS winner_higher,
       count(*) FILTER (abs(edge) <= 1e-12) AS level, count(*) FILTER (edge < -1e-12) AS winner_lower,
       avg(abs(edge)) AS mean_gap, max(abs(edge)) AS max_gap
FROM edges UNPIVOT (edge FOR feature IN (COLUMNS(* EXCLUDE (split))))
GROUP BY ALL
