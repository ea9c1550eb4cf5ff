-- Days since, and minutes of, the player's previous match.
SELECT this.match_id, this.match_won, this.player, previous.estimated_match_date AS previous_match_date,
       coalesce(this.estimated_match_date - previous.estimated_match_date, 30)::INTEGER AS days_since_last_match,
       coalesce(previous.minutes, 0) AS time_on_court_last_match
FROM player_timeline this
LEFT JOIN player_timeline previous
    ON previous.player = this.player AND previous.history_position = this.history_position - 1
