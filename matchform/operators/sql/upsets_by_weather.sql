-- Upsets and retirements in outdoor main-draw matches, by weather condition.
SELECT condition, CASE holds WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS state,
       count(*) AS matches, count(*) FILTER (winner_rank > loser_rank) AS upsets,
       count(*) FILTER (retirement_or_wo) AS retirements, upsets / matches AS upset_rate,
       retirements / matches AS retirement_rate
FROM clean_matches JOIN match_conditions USING (match_id)
WHERE round_num >= 4 AND indoor = 'O' AND winner_rank <> loser_rank
GROUP BY condition, state
