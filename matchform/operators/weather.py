"""Aggregate station readings into daily city weather, join it to matches, and audit missing data.

Temperatures are in degrees Celsius and wind speeds in km/h. Window functions in this module run over one row per
city and day, so window size is bounded by the number of days, regardless of how many matches a city hosts.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    max_by,
    month,
    percentile_approx,
    pmod,
    sequence,
    struct,
    to_date,
    when,
)

from matchform.functions.columns import finite_or_null
from matchform.operators.cities import with_city
from matchform.operators.matches import with_estimated_date
from matchform.operators.skew import salted_join
from matchform.sources.match_log import MATCH_COLUMNS, parse_matches
from matchform.sources.scratch import checkpointed, new_output_dir, new_scratch_dir
from matchform.sources.storage import CSV_WRITE_OPTIONS, require_columns

logger = logging.getLogger(__name__)

MEASURES = ["average_temp", "max_temp", "wind_speed_kmh"]
CITY_WEATHER_SCHEMA = "target_city string, weather_date date, average_temp double, max_temp double, wind_speed_kmh double"

EXTREME_HEAT_CELSIUS = 30
HOT_CELSIUS = 25
WINDY_KMH = 20
WEATHER_FLAGS = ["is_extreme_heat", "is_hot_weather", "is_windy_weather"]

# Row limit for broadcasting the station lookup, which filters out unlisted stations' readings before any shuffle.
MAX_BROADCAST_STATIONS = 1_000_000

# Matches that share this key have the same city, host country and weather.
TOURNAMENT_DAY = ["tourney_name", "estimated_match_date", "indoor"]

ENRICHED_VIEW = "enriched_matches"
ENRICHED_COLUMNS = [
    "match_id",
    *MATCH_COLUMNS,
    "clean_tourney_date",
    "target_city",
    "estimated_match_date",
    *MEASURES,
]

DateRange = tuple[date | None, date | None]


def latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings to the latest fetch per station and time. A null in that fetch overrides earlier values."""
    measures = [name for name in ["temp", "tmax", "wspd"] if name in readings.columns]
    return readings.groupBy("station_id", "time").agg(
        *[finite_or_null(max_by(name, "fetched_at")).alias(name) for name in measures],
        F.max("fetched_at").alias("fetched_at"),
    )


def aggregate_hourly_readings(hours: DataFrame) -> DataFrame:
    """Aggregate deduplicated hourly readings per station and calendar day, including counts of hot and windy hours."""
    return hours.groupBy("station_id", to_date("time").alias("weather_date")).agg(
        count("*").alias("readings"),
        avg("temp").alias("temp"),
        F.max("temp").alias("tmax"),
        avg("wspd").alias("wspd"),
        count_if(col("temp") >= EXTREME_HEAT_CELSIUS).alias("hot_hours"),
        count_if(col("wspd") >= WINDY_KMH).alias("windy_hours"),
    )


def tournament_date_range(matches: DataFrame) -> DateRange:
    """Return the earliest and latest tournament start dates of parsed matches; both are None if no match has a date."""
    start_date, end_date = matches.agg(
        F.min("clean_tourney_date"), F.max("clean_tourney_date")
    ).first()
    return start_date, end_date


def city_weather(
    spark: SparkSession,
    data_dir: str,
    span: DateRange | None = None,
    fetched_before: str | None = None,
) -> DataFrame:
    """Return one row per city and day with a station reading, optionally limited to the date range ``span``.

    The station lookup determines whether a city uses daily or hourly readings. Cities that share a station each get
    its readings. Pass a ``fetched_before`` timestamp for a point-in-time view of the data fetched before then.
    """
    stations = spark.read.parquet(f"{data_dir}/city_stations.parquet")
    daily = spark.read.parquet(f"{data_dir}/station_daily.parquet")
    hourly = spark.read.parquet(f"{data_dir}/station_hourly.parquet")
    require_columns(
        stations, ["target_city", "station_id", "resolution"], "the station lookup"
    )
    require_columns(
        daily,
        ["station_id", "time", "temp", "tmax", "wspd", "fetched_at"],
        "the daily readings",
    )
    require_columns(
        hourly,
        ["station_id", "time", "temp", "wspd", "fetched_at"],
        "the hourly readings",
    )

    if span is not None:
        start_date, end_date = (lit(day).cast("date") for day in span)
        daily = daily.filter(col("time").between(start_date, end_date))
        hourly = hourly.filter(col("time").cast("date").between(start_date, end_date))

    if fetched_before is not None:
        daily, hourly = (
            readings.filter(col("fetched_at") < fetched_before)
            for readings in [daily, hourly]
        )

    city_stations = stations.withColumn("is_hourly", col("resolution") == "hourly")
    if city_stations.count() <= MAX_BROADCAST_STATIONS:
        daily = daily.join(
            broadcast(city_stations.filter(~col("is_hourly"))),
            "station_id",
            "left_semi",
        )
        hourly = hourly.join(
            broadcast(city_stations.filter(col("is_hourly"))), "station_id", "left_semi"
        )

    latest_daily = latest_readings(daily).withColumns(
        {"weather_date": col("time"), "is_hourly": lit(False)}
    )
    hourly_rollup = aggregate_hourly_readings(latest_readings(hourly)).withColumn(
        "is_hourly", lit(True)
    )
    station_days = latest_daily.unionByName(hourly_rollup, allowMissingColumns=True)
    return station_days.join(city_stations, ["station_id", "is_hourly"]).select(
        "target_city",
        "weather_date",
        col("temp").alias("average_temp"),
        col("tmax").alias("max_temp"),
        col("wspd").alias("wind_speed_kmh"),
    )


def with_weather(
    matches: DataFrame,
    weather: DataFrame,
    spread_by: str = "match_id",
    hosts: DataFrame | None = None,
) -> DataFrame:
    """Join the three weather measures to outdoor matches by city and day, rounded to one decimal.

    Missing measures are imputed with the city's mean for that month of the year, and their ``*_observed`` columns
    are false. Matches not marked as outdoor get nulls, and the row count is preserved. If ``hosts`` is given, every
    match also gets the ``tourney_ioc`` of its city.

    Imputation runs once per city and day, before the join. ``spread_by`` is the salting column and should distinguish
    rows within a city and day. ``matches`` is scanned three times, so aggregate large inputs with ``tournament_days``.
    """
    require_columns(
        weather, ["target_city", "weather_date", *MEASURES], "the city weather"
    )
    match_days = matches.select(
        "target_city", col("estimated_match_date").alias("weather_date")
    ).distinct()
    month_window = Window.partitionBy("target_city", "weather_month")
    # The daily aggregation and monthly window share one shuffle by city and month; the date range bounds rows per key.
    city_days = (
        weather.unionByName(
            match_days.withColumn("has_matches", lit(True)), allowMissingColumns=True
        )
        .withColumn("weather_month", month("weather_date"))
        .repartition("target_city", "weather_month")
        .groupBy("target_city", "weather_month", "weather_date")
        .agg(*[F.max(name).alias(name) for name in [*MEASURES, "has_matches"]])
        .withColumns(
            {f"{name}_fallback": avg(name).over(month_window) for name in MEASURES}
        )
    )
    # Round to ten places first to remove floating-point error: the mean of 20.2 and 20.9 is 20.55, not 20.5499...
    weather_columns = {
        name: F.round(F.round(coalesce(name, f"{name}_fallback"), 10), 1)
        for name in MEASURES
    }
    weather_columns |= {f"{name}_observed": col(name).isNotNull() for name in MEASURES}
    imputed = city_days.filter(col("has_matches")).select(
        "target_city",
        col("weather_date").alias("estimated_match_date"),
        *[value.alias(name) for name, value in weather_columns.items()],
    )
    if hosts is not None:
        require_columns(hosts, ["target_city", "tourney_ioc"], "the host countries")
        imputed = imputed.join(
            hosts.select("target_city", "tourney_ioc"), "target_city", "left"
        )

    # A struct key makes the join null-safe, so a match without a date still gets its host country.
    join_key = struct("target_city", "estimated_match_date")
    lookup = imputed.withColumn("city_day", join_key).drop(
        "target_city", "estimated_match_date"
    )
    joined = salted_join(
        matches.withColumn("city_day", join_key),
        lookup,
        ["city_day"],
        [spread_by],
        "left",
    )
    outdoor_columns = {
        name: when(col("indoor") == "O", col(name)) for name in weather_columns
    }
    return joined.withColumns(outdoor_columns).drop("city_day")


def with_weather_flags(matches: DataFrame) -> DataFrame:
    """Flag extreme heat, hot weather and strong wind as 1 or 0. Flags are 0 for indoor matches and missing weather."""
    return matches.withColumns(
        {
            "is_extreme_heat": when(
                col("max_temp") >= EXTREME_HEAT_CELSIUS, 1
            ).otherwise(0),
            "is_hot_weather": when(col("average_temp") >= HOT_CELSIUS, 1).otherwise(0),
            "is_windy_weather": when(col("wind_speed_kmh") >= WINDY_KMH, 1).otherwise(
                0
            ),
        }
    )


def tournament_days(matches: DataFrame) -> DataFrame:
    """Count parsed ``matches`` per ``TOURNAMENT_DAY`` key and tournament start date, and checkpoint the result."""
    grouped = with_estimated_date(matches).groupBy(
        *TOURNAMENT_DAY, "clean_tourney_date"
    )
    return checkpointed(grouped.agg(count("*").alias("matches")))


def enrich_match_records(
    matches: DataFrame,
    rules: DataFrame,
    weather: DataFrame,
    hosts: DataFrame | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Enrich parsed matches with city, estimated date, outdoor weather and, if ``hosts`` is given, host country.

    The values are computed on the small ``tournament_days`` aggregate and joined back once. Pass ``days`` to reuse
    a precomputed aggregate. All input columns are preserved.
    """
    spark = matches.sparkSession
    days = tournament_days(matches) if days is None else days
    match_counts = days.groupBy(*TOURNAMENT_DAY).agg(F.sum("matches").alias("matches"))
    lookup = with_weather(
        with_city(match_counts, rules), weather, "tourney_name", hosts
    )

    # Salt each key in proportion to its match count, at four salts per average-sized partition. Fewer than four keys
    # per partition can then have multiple salts, which bounds the size of the skewed-key broadcast.
    target_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = ceil(
        col("matches") * target_buckets / days.agg(F.sum("matches")).scalar()
    ).cast("int")
    join_key = struct(*TOURNAMENT_DAY)
    added_columns = [
        "target_city",
        *MEASURES,
        *([] if hosts is None else ["tourney_ioc"]),
    ]
    # Materialize the lookup so Spark knows its size and, if it is small, broadcasts it to avoid shuffling the matches.
    path = new_scratch_dir(spark, "tournament-days")
    lookup.select(
        join_key.alias("tournament_day"), num_salts.alias("day_salts"), *added_columns
    ).write.parquet(path)
    lookup = spark.read.parquet(path)

    skewed_keys = lookup.filter(col("day_salts") > 1).select(
        "tournament_day", "day_salts"
    )
    salted_lookup = lookup.withColumn(
        "day_salt", explode(sequence(lit(0), col("day_salts") - 1))
    )
    return (
        with_estimated_date(matches.drop(*added_columns))
        .withColumn("tournament_day", join_key)
        .join(broadcast(skewed_keys), "tournament_day", "left")
        .withColumn("day_salt", pmod(F.hash("match_id"), coalesce("day_salts", lit(1))))
        .join(salted_lookup.drop("day_salts"), ["tournament_day", "day_salt"], "left")
        .drop("tournament_day", "day_salt", "day_salts")
    )


def load_enriched_log(
    spark: SparkSession, data_dir: str, hosts: DataFrame | None = None
) -> DataFrame:
    """Load the full match log, including extra columns, and enrich it with weather for its date range in two scans."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    matches = parse_matches(log)
    days = tournament_days(matches)
    return enrich_match_records(
        matches,
        rules,
        city_weather(spark, data_dir, tournament_date_range(days)),
        hosts,
        days,
    )


def coverage_by_city(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the days of weather data available for each city in the station lookup."""
    is_complete = (
        isnotnull("average_temp") & isnotnull("max_temp") & isnotnull("wind_speed_kmh")
    )
    coverage = weather.groupBy("target_city").agg(
        count("*").alias("days"),
        count_if(is_complete).alias("complete_days"),
        F.min("weather_date").alias("first_day"),
        F.max("weather_date").alias("last_day"),
    )
    return (
        stations.select("target_city", "station_id", "resolution")
        .join(coverage, "target_city", "left")
        .fillna(0, ["days", "complete_days"])
        .withColumn("status", when(col("days") > 0, "retrieved").otherwise("empty"))
    )


def days_without_weather(enriched: DataFrame) -> DataFrame:
    """Return the distinct outdoor tournament days with a missing weather measure, sorted by tournament name."""
    has_null_measure = (
        col("average_temp").isNull()
        | col("max_temp").isNull()
        | col("wind_speed_kmh").isNull()
    )
    return (
        enriched.filter((col("indoor") == "O") & has_null_measure)
        .select("tourney_name", "target_city", "estimated_match_date", *MEASURES)
        .distinct()
        .orderBy(asc_nulls_last("tourney_name"), "estimated_match_date")
    )


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly station readings to daily mean temperature, maximum temperature and mean wind speed."""
    hourly = spark.read.parquet(f"{data_dir}/station_hourly.parquet")
    return aggregate_hourly_readings(latest_readings(hourly)).drop(
        "hot_hours", "windy_hours"
    )


def write_city_weather(
    weather: DataFrame,
    stations: DataFrame,
    output_dir: str,
    even_if_empty: bool = False,
) -> None:
    """Write the ``station_coverage`` and ``city_weather`` CSVs. By default, skip the latter if ``weather`` is empty."""
    coverage = coverage_by_city(stations, weather)
    coverage.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{output_dir}/station_coverage"
    )
    if not even_if_empty and weather.isEmpty():
        logger.warning(
            "No station has readings in the span of the match log; the city weather was not replaced"
        )
    else:
        weather.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
            f"{output_dir}/city_weather"
        )


def build_city_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build daily weather per city for the match log's date range, and write it as the ``city_weather`` CSV.

    Also writes ``station_coverage``, showing which stations had data. If none did, existing weather output is kept.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    stations = spark.read.parquet(f"{data_dir}/city_stations.parquet")
    weather = checkpointed(
        city_weather(spark, data_dir, tournament_date_range(parse_matches(log)))
    )
    write_city_weather(
        weather, stations, output_dir or new_output_dir(spark, "city-weather")
    )
    return weather


def monthly_weather_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means used to impute missing weather, per city and month of the year across all years."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    weather = city_weather(spark, data_dir, tournament_date_range(parse_matches(log)))
    return weather.groupBy(
        "target_city", month("weather_date").alias("weather_month")
    ).agg(
        count("*").alias("days"),
        avg("average_temp").alias("fallback_avg_temp"),
        avg("max_temp").alias("fallback_max_temp"),
        avg("wind_speed_kmh").alias("fallback_wspd"),
    )


def enrich_matches(
    spark: SparkSession, data_dir: str, view: str = ENRICHED_VIEW
) -> DataFrame:
    """Enrich matches with city, estimated date and outdoor weather, and register a temp view with all log columns."""
    enriched = load_enriched_log(spark, data_dir)
    enriched.createOrReplaceTempView(view)
    return enriched.select(*ENRICHED_COLUMNS)


def enriched_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the enriched matches with the lowest ids, to spot-check the city and weather joins."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    weather = city_weather(spark, data_dir, tournament_date_range(parse_matches(log)))
    sample = checkpointed(
        log.select("match_id", *MATCH_COLUMNS).orderBy("match_id").limit(rows)
    )
    return (
        enrich_match_records(parse_matches(sample), rules, weather)
        .select(*ENRICHED_COLUMNS)
        .orderBy("match_id")
    )


def match_weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matches played in extreme heat, hot weather or strong wind, based on the rounded measures."""
    return with_weather_flags(load_enriched_log(spark, data_dir)).select(
        "match_id", *WEATHER_FLAGS
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather coverage over the match log's date range for each city in the station lookup."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    stations = spark.read.parquet(f"{data_dir}/city_stations.parquet")
    return coverage_by_city(
        stations,
        city_weather(spark, data_dir, tournament_date_range(parse_matches(log))),
    )


def missing_weather_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outdoor tournament days that are still missing a weather measure after monthly mean imputation."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    days = tournament_days(parse_matches(log))
    weather = city_weather(spark, data_dir, tournament_date_range(days))
    outdoor_days = with_city(days.filter(col("indoor") == "O"), rules)
    return days_without_weather(
        with_weather(outdoor_days, weather, spread_by="tourney_name")
    )


def weather_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outdoor matches with observed, imputed and missing values, per city and measure."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    days = tournament_days(parse_matches(log))
    weather = city_weather(spark, data_dir, tournament_date_range(days))
    outdoor_days = with_city(
        days.filter(col("indoor") == "O"), rules
    ).withColumnRenamed("matches", "count")

    source_columns = {
        name: when(col(f"{name}_observed"), "observed")
        .when(isnotnull(name), "imputed")
        .otherwise("missing")
        for name in MEASURES
    }
    source_counts = [
        F.sum(when(col("source") == source, col("count")).otherwise(0)).alias(source)
        for source in ["observed", "imputed", "missing"]
    ]
    return (
        with_weather(outdoor_days, weather, spread_by="tourney_name")
        .withColumns(source_columns)
        .unpivot(["target_city", "count"], MEASURES, "measure", "source")
        .groupBy("target_city", "measure")
        .agg(F.sum("count").alias("matches"), *source_counts)
    )


def weather_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather date range and the number of outdoor matches that fall outside it.

    The range is based on tournament start dates, but qualifying is played before the start and finals up to two weeks
    after it. Out-of-range matches are imputed with monthly means even if the station has readings.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    matches = with_estimated_date(parse_matches(log))
    start_date, end_date = (
        lit(day).cast("date") for day in tournament_date_range(matches)
    )
    match_date = col("estimated_match_date")
    return matches.filter(col("indoor") == "O").agg(
        start_date.alias("first_start"),
        end_date.alias("last_start"),
        F.min(match_date).alias("first_match_day"),
        F.max(match_date).alias("last_match_day"),
        count(match_date).alias("outdoor_matches"),
        count_if(match_date < start_date).alias("before_span"),
        count_if(match_date > end_date).alias("after_span"),
    )


def weather_fallback_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of monthly mean imputation, per city and measure.

    Each observed day is compared with the leave-one-out mean for that month of the year. ``missed_alerts`` counts
    false negatives (the day reaches the measure's heat or wind threshold but the mean does not), and
    ``false_alerts`` counts false positives.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    weather = city_weather(spark, data_dir, tournament_date_range(parse_matches(log)))
    value = col("value")
    leave_one_out_mean = col("mean_of_others")
    month_window = Window.partitionBy("target_city", "measure", "weather_month")
    daily_values = (
        weather.withColumn("weather_month", month("weather_date"))
        .unpivot(["target_city", "weather_month"], MEASURES, "measure", "value")
        .filter(value.isNotNull())
        .withColumns(
            {
                "month_sum": F.sum(value).over(month_window),
                "month_days": count("*").over(month_window),
            }
        )
        .filter(col("month_days") > 1)
        .withColumn(
            "mean_of_others",
            F.round((col("month_sum") - value) / (col("month_days") - 1), 10),
        )
    )
    thresholds = map_from_arrays(
        lit(MEASURES), lit([HOT_CELSIUS, EXTREME_HEAT_CELSIUS, WINDY_KMH])
    )
    threshold = thresholds[col("measure")]
    is_alert = F.round(value, 10) >= threshold
    return daily_values.groupBy("target_city", "measure").agg(
        count("*").alias("days"),
        avg(F.abs(value - leave_one_out_mean)).alias("mean_error"),
        count_if(is_alert).alias("alert_days"),
        count_if(is_alert & (leave_one_out_mean < threshold)).alias("missed_alerts"),
        count_if(~is_alert & (leave_one_out_mean >= threshold)).alias("false_alerts"),
    )


def weather_outlier_audit(
    spark: SparkSession, data_dir: str, spreads: float = 5.0
) -> DataFrame:
    """Return daily values more than ``spreads`` interquartile ranges outside the quartiles for their city and month.

    No job removes outliers, so a wind speed entered ten times too high flags its day as windy and inflates the monthly
    mean used for imputation. Months with fewer than ten values are excluded because the sample is too small.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    weather = city_weather(spark, data_dir, tournament_date_range(parse_matches(log)))
    value = col("value")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    month_window = Window.partitionBy("target_city", "measure", "weather_month")
    distance = greatest(q1 - value, value - q3)
    return (
        weather.withColumn("weather_month", month("weather_date"))
        .unpivot(
            ["target_city", "weather_date", "weather_month"],
            MEASURES,
            "measure",
            "value",
        )
        .filter(value.isNotNull())
        .withColumns(
            {
                "month_days": count("*").over(month_window),
                "lower_quartile": F.percentile(value, 0.25).over(month_window),
                "upper_quartile": F.percentile(value, 0.75).over(month_window),
            }
        )
        .filter(
            (col("month_days") >= 10)
            & (F.round(distance - spreads * (q3 - q1), 10) > 0)
        )
        .drop("weather_month", "month_days")
    )


def weather_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of days without temperature data in the match log's date range, for backfilling.

    Gaps are derived from consecutive observed dates, so the missing days never need to be enumerated.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    stations = spark.read.parquet(f"{data_dir}/city_stations.parquet")
    date_range = tournament_date_range(parse_matches(log))
    start_date, end_date = (lit(day).cast("date") for day in date_range)

    observed_days = city_weather(spark, data_dir, date_range).filter(
        col("average_temp").isNotNull()
    )
    # Add a sentinel row per city on the day after the range ends, so trailing gaps are detected.
    sentinel_days = stations.select(
        "target_city", date_add(end_date, 1).alias("weather_date")
    )
    previous_date = lag("weather_date").over(
        Window.partitionBy("target_city").orderBy("weather_date")
    )
    gaps = sentinel_days.unionByName(
        observed_days.select("target_city", "weather_date")
    ).select(
        "target_city",
        coalesce(date_add(previous_date, 1), start_date).alias("gap_start"),
        date_sub("weather_date", 1).alias("gap_end"),
    )
    return gaps.withColumn("gap_days", datediff("gap_end", "gap_start") + 1).filter(
        col("gap_days") > 0
    )


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weather percentiles per city, to show how often the fixed heat and wind thresholds are reached.

    The estimates come from mergeable sketches and have a rank error of at most 0.1%.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    weather = city_weather(spark, data_dir, tournament_date_range(parse_matches(log)))
    percentiles = [50, 90, 95]
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy=1_000
    )
    return (
        weather.unpivot("target_city", MEASURES, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("target_city", "measure")
        .agg(
            count("*").alias("days"),
            map_from_arrays(lit(percentiles), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("target_city", "measure", "percentile", "days", "estimate")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, data type and null count for every column of the enriched matches, in one pass."""
    enriched = load_enriched_log(spark, data_dir).select(*ENRICHED_COLUMNS)
    counts = enriched.agg(
        count("*").alias("row_count"),
        *[count(name).alias(name) for name in ENRICHED_COLUMNS],
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            "row_count",
            (col("row_count") - col(name)).alias("null_count"),
        )
        for name, data_type in enriched.dtypes
    ]
    return counts.select(inline(array(*column_stats)))
