-- Per weather flag, the earlier win rate in matches with the same value of it.
SELECT match_id, match_won, player, is_extreme_heat, is_hot_weather, is_windy_weather,
       coalesce(avg(match_won) FILTER (player IS NOT NULL) OVER same_heat, 0.5) AS extreme_heat_win_pct,
       coalesce(avg(match_won) FILTER (player IS NOT NULL) OVER same_warmth, 0.5) AS hot_weather_win_pct,
       coalesce(avg(match_won) FILTER (player IS NOT NULL) OVER same_wind, 0.5) AS windy_weather_win_pct
FROM player_timeline JOIN match_weather_flags USING (match_id)
WINDOW same_heat AS (PARTITION BY player, is_extreme_heat
                     ORDER BY history_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       same_warmth AS (PARTITION BY player, is_hot_weather
                       ORDER BY history_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       same_wind AS (PARTITION BY player, is_windy_weather
                     ORDER BY history_position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
