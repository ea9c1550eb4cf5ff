-- The 18 features that need nothing but match results.
SELECT match_id, match_won, avg_career_rank, career_high_rank, days_since_career_high, days_since_last_match,
       time_on_court_last_match, time_on_court_this_tournament, sets_dropped_this_tournament, best_win_this_tournament,
       matches_on_surface_this_season, surface_win_pct, surface_win_streak, win_pct_against_opponent_hand, h2h_wins,
       h2h_total_matches, h2h_win_pct, main_draw_wins_last_tournament, days_since_last_injury, best_win_last_30_days
FROM career_rank_features
JOIN rest_features USING (match_id, match_won)
JOIN tournament_load_features USING (match_id, match_won)
JOIN surface_form_features USING (match_id, match_won)
JOIN opponent_hand_win_rate USING (match_id, match_won)
JOIN head_to_head_features USING (match_id, match_won)
JOIN last_tournament_wins USING (match_id, match_won)
JOIN injury_recency USING (match_id, match_won)
JOIN best_recent_win USING (match_id, match_won)
