-- Win rates by extra hours on court in the tournament and by rest, both relative to the opponent.
WITH sides AS (
    SELECT match_id, match_won, time_on_court_this_tournament AS court_time, days_since_last_match AS rest_days
    FROM player_timeline
    JOIN tournament_load_features USING (match_id, match_won)
    JOIN rest_features USING (match_id, match_won)
    WHERE round_num >= 4
)
SELECT greatest(-4, least(4, trunc((own.court_time - other.court_time) / 60)))::INTEGER AS extra_hours,
       ['less', 'same', 'more'][sign(own.rest_days - other.rest_days) + 2] AS rest,
       count(*) AS appearances, sum(own.match_won)::BIGINT AS wins, avg(own.match_won) AS win_rate
FROM sides own JOIN sides other ON other.match_id = own.match_id AND other.match_won <> own.match_won
GROUP BY ALL
