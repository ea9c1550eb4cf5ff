-- Per season, how many pairs loose and name-based pairing give.
WITH partners AS (
    SELECT won.match_id, won.match_year, won.round_num, count(lost.match_id) AS loose,
           count(lost.match_id) FILTER (won.player IS NOT DISTINCT FROM lost.opponent
                                        AND won.opponent IS NOT DISTINCT FROM lost.player) AS named
    FROM player_timeline won
    LEFT JOIN player_timeline lost
        ON lost.match_won = 0 AND lost.estimated_match_date = won.estimated_match_date
       AND lost.round_num = won.round_num AND lost.tourney_id IS NOT DISTINCT FROM won.tourney_id
    WHERE won.match_won = 1 AND won.round_num >= 4
    GROUP BY ALL
)
SELECT match_year, count(*) AS matches, count(*) FILTER (round_num = 11) AS finals,
       sum(loose)::BIGINT AS loose_pairs, sum(named)::BIGINT AS named_pairs
FROM partners
GROUP BY ALL
