-- Daily values more than five interquartile ranges outside the quartiles of their city and month of the year.
SELECT target_city, weather_date, measure, value, quantile_cont(value, 0.25) OVER same_month AS lower_quartile,
       quantile_cont(value, 0.75) OVER same_month AS upper_quartile
FROM build_city_weather UNPIVOT (value FOR measure IN (average_temp, max_temp, wind_speed_kmh))
WINDOW same_month AS (PARTITION BY target_city, measure, month(weather_date))
QUALIFY count(*) OVER same_month >= 10
    AND round(greatest(lower_quartile - value, value - upper_quartile) - 5 * (upper_quartile - lower_quartile), 10) > 0
