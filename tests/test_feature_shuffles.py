"""Tests for the shuffles performed when building features."""

from pyspark.sql.functions import col, date_from_unix_date, lit

from matchform.operators import features, weather


def test_weather_is_shuffled_once_for_daily_values_and_monthly_means(spark, tmp_path):
    city = lit("Alba").alias("target_city")
    day = date_from_unix_date(col("id").cast("int"))
    measures = [col("id").cast("double").alias(name) for name in weather.MEASURES]
    spark.range(3).select(city, day.alias("weather_date"), *measures).write.parquet(
        f"{tmp_path}/weather"
    )
    matches = spark.range(4).select(
        "id", city, day.alias("estimated_match_date"), lit("O").alias("indoor")
    )
    result = weather.with_weather(
        matches, spark.read.parquet(f"{tmp_path}/weather"), spread_by="id"
    )

    plan_above_scan, _ = (
        result._jdf.queryExecution().executedPlan().toString().split("FileScan")
    )
    assert plan_above_scan.partition("Window")[2].count("Exchange") == 1
    assert sorted(result.select("id", "max_temp").collect()) == [
        (0, 0.0),
        (1, 1.0),
        (2, 2.0),
        (3, 1.0),
    ]
