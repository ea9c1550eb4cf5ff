-- How well backing the underdog who leads in one feature calls upsets in the test matches.
WITH calls AS (
    SELECT retirement_or_wo, winner_rank > loser_rank AS actual,
           unnest(['surface_win_pct', 'h2h_win_pct', 'main_draw_wins_last_tournament']) AS feature,
           unnest([underdog.surface_win_pct > favourite.surface_win_pct, underdog.h2h_win_pct > favourite.h2h_win_pct,
                   underdog.main_draw_wins_last_tournament > favourite.main_draw_wins_last_tournament]) AS predicted
    FROM clean_matches
    JOIN chronological_split USING (match_id)
    JOIN result_features underdog USING (match_id)
    JOIN result_features favourite USING (match_id)
    WHERE split = 'test' AND winner_rank <> loser_rank AND underdog.match_won = (winner_rank > loser_rank)::INTEGER
      AND favourite.match_won <> underdog.match_won
),
cells AS (
    SELECT feature, unnest(['all', 'completed']) AS scope
    FROM (VALUES ('surface_win_pct'), ('h2h_win_pct'), ('main_draw_wins_last_tournament')) names(feature)
)
SELECT cells.feature, scope, count(actual) AS matches, count(*) FILTER (actual) AS actual_upsets,
       count(*) FILTER (predicted) AS predicted_upsets, count(*) FILTER (actual AND predicted) AS hits,
       count(*) FILTER (actual AND NOT predicted) AS misses, count(*) FILTER (predicted AND NOT actual) AS false_alarms,
       avg(actual::INTEGER) AS upset_rate, avg(actual::INTEGER) FILTER (predicted) AS upset_precision,
       avg(predicted::INTEGER) FILTER (actual) AS upset_recall
FROM cells LEFT JOIN calls ON calls.feature = cells.feature AND (scope = 'all' OR NOT retirement_or_wo)
GROUP BY ALL
