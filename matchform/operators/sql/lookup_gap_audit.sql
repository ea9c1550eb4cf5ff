-- Cities that lack a station, a host country or a match.
WITH played AS (
    SELECT target_city, count(*) AS matches, count(*) FILTER (indoor = 'O') AS outdoor_matches
    FROM tournament_cities JOIN match_log USING (match_id)
    WHERE target_city IS NOT NULL
    GROUP BY ALL
)
SELECT target_city, coalesce(matches, 0) AS matches, coalesce(outdoor_matches, 0) AS outdoor_matches,
       station_id IS NOT NULL AS has_station, tourney_ioc IS NOT NULL AS has_host
FROM played FULL JOIN city_stations USING (target_city) FULL JOIN host_countries USING (target_city)
WHERE played.matches IS NULL OR station_id IS NULL OR tourney_ioc IS NULL
