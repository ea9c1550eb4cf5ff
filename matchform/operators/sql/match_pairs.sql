-- The winner's edge in every model feature, per main-draw match.
SELECT played.match_id, played.estimated_match_date, played.round_num, winner_rank, loser_rank, retirement_or_wo,
       winner_rank::DOUBLE - loser_rank AS rank_edge,
       coalesce(won.age, 0) - coalesce(lost.age, 0) AS age_edge,
       won.avg_career_rank::DOUBLE - lost.avg_career_rank AS avg_career_rank_edge,
       won.career_high_rank::DOUBLE - lost.career_high_rank AS career_high_rank_edge,
       won.days_since_career_high::DOUBLE - lost.days_since_career_high AS days_since_career_high_edge,
       won.days_since_last_match::DOUBLE - lost.days_since_last_match AS days_since_last_match_edge,
       won.main_draw_wins_last_tournament::DOUBLE - lost.main_draw_wins_last_tournament
           AS main_draw_wins_last_tournament_edge,
       won.time_on_court_last_match::DOUBLE - lost.time_on_court_last_match AS time_on_court_last_match_edge,
       won.time_on_court_this_tournament::DOUBLE - lost.time_on_court_this_tournament
           AS time_on_court_this_tournament_edge,
       won.sets_dropped_this_tournament::DOUBLE - lost.sets_dropped_this_tournament
           AS sets_dropped_this_tournament_edge,
       won.best_win_this_tournament::DOUBLE - lost.best_win_this_tournament AS best_win_this_tournament_edge,
       won.best_win_last_30_days::DOUBLE - lost.best_win_last_30_days AS best_win_last_30_days_edge,
       won.days_since_last_injury::DOUBLE - lost.days_since_last_injury AS days_since_last_injury_edge,
       won.matches_on_surface_this_season::DOUBLE - lost.matches_on_surface_this_season
           AS matches_on_surface_this_season_edge,
       won.surface_win_pct::DOUBLE - lost.surface_win_pct AS surface_win_pct_edge,
       won.surface_win_streak::DOUBLE - lost.surface_win_streak AS surface_win_streak_edge,
       won.win_pct_against_opponent_hand::DOUBLE - lost.win_pct_against_opponent_hand
           AS win_pct_against_opponent_hand_edge,
       won.h2h_wins::DOUBLE - lost.h2h_wins AS h2h_wins_edge,
       won.h2h_total_matches::DOUBLE - lost.h2h_total_matches AS h2h_total_matches_edge,
       won.h2h_win_pct::DOUBLE - lost.h2h_win_pct AS h2h_win_pct_edge,
       won.is_home_ground::DOUBLE - lost.is_home_ground AS is_home_ground_edge,
       won.extreme_heat_win_pct::DOUBLE - lost.extreme_heat_win_pct AS extreme_heat_win_pct_edge,
       won.hot_weather_win_pct::DOUBLE - lost.hot_weather_win_pct AS hot_weather_win_pct_edge,
       won.windy_weather_win_pct::DOUBLE - lost.windy_weather_win_pct AS windy_weather_win_pct_edge
FROM clean_matches played
JOIN build_player_features won ON won.match_id = played.match_id AND won.match_won = 1
JOIN build_player_features lost ON lost.match_id = played.match_id AND lost.match_won = 0
WHERE played.round_num >= 4
