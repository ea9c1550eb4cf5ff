-- Running mean rank, best rank and days since that best, the current match included.
WITH running AS (
    SELECT *, avg(rank) FILTER (player IS NOT NULL) OVER so_far AS mean_rank,
           min(rank) FILTER (player IS NOT NULL) OVER so_far AS best_rank
    FROM player_timeline
    WINDOW so_far AS (PARTITION BY player ORDER BY history_position)
)
SELECT match_id, match_won, player, coalesce(mean_rank, 2000) AS avg_career_rank,
       coalesce(best_rank, 2000) AS career_high_rank,
       max(estimated_match_date) FILTER (rank = best_rank) OVER (PARTITION BY player ORDER BY history_position)
           AS career_high_date,
       coalesce(estimated_match_date - career_high_date, 0)::INTEGER AS days_since_career_high
FROM running
