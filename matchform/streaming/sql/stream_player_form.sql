-- Every player's form after the whole log.
WITH rows AS (
    SELECT *, coalesce(max(history_position) FILTER (match_won = 0) OVER (PARTITION BY player), 0) AS last_loss
    FROM player_timeline
    WHERE player IS NOT NULL
)
SELECT player, count(*) AS matches, sum(match_won)::BIGINT AS wins, coalesce(avg(rank), 2000) AS avg_career_rank,
       coalesce(min(rank), 2000) AS career_high_rank, max(estimated_match_date) AS last_match_date,
       arg_max(minutes, history_position) AS last_match_minutes,
       count(*) FILTER (history_position > last_loss) AS win_streak,
       max(estimated_match_date) FILTER (injury_loss = 1) AS last_injury_date
FROM rows
GROUP BY ALL
