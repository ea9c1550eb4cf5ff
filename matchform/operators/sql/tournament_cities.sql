-- Each match's city: that of the first rule that fits the tournament name, else the name itself.
SELECT match_id, tourney_name, coalesce(arg_min(target_city, priority), tourney_name) AS target_city,
       min(priority) AS rule_priority
FROM match_log
LEFT JOIN city_rules
    ON (kind = 'equals' AND tourney_name = pattern) OR (kind = 'contains' AND contains(tourney_name, pattern))
GROUP BY match_id, tourney_name
