-- Each observed day against the mean of the other days of the same month of the year.
WITH days AS (
    SELECT target_city, measure, value, round(avg(value) OVER other_days, 10) AS mean,
           CASE measure WHEN 'average_temp' THEN 25 WHEN 'max_temp' THEN 30 ELSE 20 END AS threshold,
           round(value, 10) >= threshold AS is_alert
    FROM build_city_weather UNPIVOT (value FOR measure IN (average_temp, max_temp, wind_speed_kmh))
    WINDOW other_days AS (PARTITION BY target_city, measure, month(weather_date) ORDER BY weather_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT target_city, measure, count(*) AS days, avg(abs(value - mean)) AS mean_error,
       count(*) FILTER (is_alert) AS alert_days, count(*) FILTER (is_alert AND mean < threshold) AS missed_alerts,
       count(*) FILTER (NOT is_alert AND mean >= threshold) AS false_alerts
FROM days
WHERE mean IS NOT NULL
GROUP BY ALL
