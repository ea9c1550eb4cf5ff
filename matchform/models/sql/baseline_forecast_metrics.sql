-- Accuracy and log loss of a coin and of single win rates.
WITH forecasts AS (
    SELECT split, unnest(['coin', 'surface_win_pct', 'win_pct_against_opponent_hand', 'h2h_win_pct']) AS forecaster,
           0.5 + unnest([0, won.surface_win_pct - lost.surface_win_pct,
                         won.win_pct_against_opponent_hand - lost.win_pct_against_opponent_hand,
                         won.h2h_win_pct - lost.h2h_win_pct]) / 2 AS chance
    FROM chronological_split JOIN result_features won USING (match_id) JOIN result_features lost USING (match_id)
    WHERE won.match_won = 1 AND lost.match_won = 0
)
SELECT split, forecaster, count(*) AS pairs, avg((sign(chance - 0.5) + 1) / 2) AS accuracy,
       avg(-ln(greatest(chance, 1e-15))) AS log_loss
FROM forecasts
GROUP BY ALL
