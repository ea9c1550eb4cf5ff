-- How often the underdog wins, by surface and size of the ranking gap.
SELECT surface,
       list_max([bound FOR bound IN [1, 10, 25, 50, 100, 250, 500] IF bound <= abs(winner_rank::BIGINT - loser_rank)])
           AS gap_from,
       count(*) AS matches, count(*) FILTER (winner_rank > loser_rank) AS upsets, upsets / matches AS upset_rate
FROM clean_matches
WHERE round_num >= 4 AND winner_rank <> loser_rank
GROUP BY surface, gap_from
