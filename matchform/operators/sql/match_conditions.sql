-- Three rows per match: whether each weather condition held, null where its measure is unknown.
SELECT match_id, unnest(['extreme_heat', 'hot', 'windy']) AS condition,
       unnest([max_temp >= 30, average_temp >= 25, wind_speed_kmh >= 20]) AS holds
FROM enrich_matches
