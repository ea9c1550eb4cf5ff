"""A live view of enriched matches over catalog tables. Table changes are visible the next time the view is queried.

A view created from a DataFrame pins its tables' file listings at creation time, so this view is defined in SQL, which
Spark resolves on every query. It is not materialized and needs no scratch space.
"""

import hashlib
import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from matchform.operators.matches import EXACT_DATE_YEARS
from matchform.operators.weather import MEASURES, city_weather, tournament_date_range
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import scratch_scoped, new_output_dir, materialize

logger = logging.getLogger(__name__)

# Limit the number of city rules because every task holds all of them in memory.
MAX_VIEW_RULES = 100_000

# Mirrors the logic of ``operators.weather.enrich_match_records``. City and weather are resolved once per tournament
# day, then attached to the matches in a single join. Both join sides are plain shuffles, so adaptive query execution
# can broadcast the tournament days when they are small enough and split skewed partitions otherwise.
ENRICHED_VIEW_SQL = """
WITH offsets AS (
    SELECT *,
           CASE draw_size WHEN 128 THEN 14 WHEN 96 THEN 12 ELSE 7 END AS days_of_play,
           unix_date(clean_tourney_date) + CASE
               WHEN year(clean_tourney_date) IN ({exact_years}) THEN 0
               WHEN round = 'Q1' THEN -2
               WHEN round = 'Q2' THEN -1
               WHEN round = 'Q3' OR draw_size <= 1 OR match_num IS NULL THEN 0
               WHEN draw_size IS NULL THEN 6
               ELSE least(floor(match_num / (draw_size - 1) * days_of_play), days_of_play - 1)
           END AS day_number
    FROM {matches}
),
dated AS (
    SELECT * EXCEPT (days_of_play, day_number),
           CASE WHEN day_number BETWEEN unix_date(DATE '0001-01-01') AND unix_date(DATE '9999-12-31')
                THEN date_from_unix_date(CAST(day_number AS INT)) END AS estimated_match_date
    FROM offsets
),
tournament_days AS (
    SELECT *, (SELECT sort_array(collect_list(struct(priority, kind, pattern, target_city))) FROM {rules}) AS rules
    FROM (SELECT DISTINCT tourney_name, estimated_match_date FROM dated)
),
city_days AS (
    SELECT coalesce(get(filter(rules, rule -> rule.kind = 'equals' AND tourney_name = rule.pattern
                                           OR rule.kind = 'contains' AND contains(tourney_name, rule.pattern)),
                        0).target_city, tourney_name) AS target_city,
           estimated_match_date AS weather_date,
           struct(tourney_name, estimated_match_date) AS tournament_day,
           NULL AS average_temp, NULL AS max_temp, NULL AS wind_speed_kmh
    FROM tournament_days
    UNION ALL
    SELECT target_city, weather_date, NULL, average_temp, max_temp, wind_speed_kmh FROM {weather}
),
conditions AS (
    SELECT tournament_day, target_city,
           coalesce(max(average_temp) OVER same_day, avg(average_temp) OVER same_month) AS average_temp,
           coalesce(max(max_temp) OVER same_day, avg(max_temp) OVER same_month) AS max_temp,
           coalesce(max(wind_speed_kmh) OVER same_day, avg(wind_speed_kmh) OVER same_month) AS wind_speed_kmh
    FROM (SELECT *, month(weather_date) AS weather_month FROM city_days)
    WINDOW same_month AS (PARTITION BY target_city, weather_month),
           same_day AS (PARTITION BY target_city, weather_month ORDER BY weather_date RANGE CURRENT ROW)
)
SELECT dated.*, conditions.target_city,
       CASE WHEN indoor = 'O' THEN round(round(conditions.average_temp, 10), 1) END AS average_temp,
       CASE WHEN indoor = 'O' THEN round(round(conditions.max_temp, 10), 1) END AS max_temp,
       CASE WHEN indoor = 'O' THEN round(round(conditions.wind_speed_kmh, 10), 1) END AS wind_speed_kmh
FROM dated LEFT JOIN conditions ON struct(tourney_name, estimated_match_date) = tournament_day
"""


def replace_table(df: DataFrame, name: str, output_dir: str) -> None:
    """Save a DataFrame as an external catalog table, overwriting any existing data and schema."""
    df.write.saveAsTable(name, "parquet", "overwrite", path=f"{output_dir}/{name}")


def define_enriched_view(
    spark: SparkSession,
    view: str,
    matches: str,
    weather: str,
    rules: str,
    temporary: bool = False,
) -> None:
    """Create or replace a view over the catalog tables of typed matches, city weather and city rules.

    The view has all match columns plus the estimated match date, city and outdoor weather. As with any Spark table,
    changes written by another session become visible after ``REFRESH TABLE``.
    """
    if spark.table(rules).count() > MAX_VIEW_RULES:
        raise ValueError(
            f"A view can hold {MAX_VIEW_RULES} city rules; enrich() takes any number"
        )
    exact_years = ", ".join(map(str, EXACT_DATE_YEARS))
    query = ENRICHED_VIEW_SQL.format(
        matches=matches, weather=weather, rules=rules, exact_years=exact_years
    )
    spark.sql(f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW {view} AS {query}")


def update_weather(weather: DataFrame, table_name: str) -> None:
    """Overwrite the data in a weather table without dropping the table or any dependent views."""
    weather.select(weather.sparkSession.table(table_name).columns).write.insertInto(
        table_name, overwrite=True
    )


@scratch_scoped
def live_enriched_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: str | None = None,
    new_days: int = 90,
) -> DataFrame:
    """Create the live view and compare it before and after loading the last ``new_days`` days of fetched readings.

    The matches, the rules and the weather fetched before that cutoff are saved under ``output_dir`` as the tables
    ``VIEW_matches``, ``VIEW_rules`` and ``VIEW_weather``. The view is queried before and after updating only the
    weather table, and both sets of values for each match are written to ``weather_changes``.
    The default view name is derived from a hash of ``output_dir``.
    """
    output_dir = output_dir or new_output_dir(spark, "live-view")
    view = view or f"enriched_{hashlib.sha256(output_dir.encode()).hexdigest()[:8]}"
    matches_table, weather_table, rules_table = (
        f"{view}_{name}" for name in ["matches", "weather", "rules"]
    )
    daily_df, hourly_df = (
        spark.read.parquet(f"{data_dir}/station_{name}.parquet")
        for name in ["daily", "hourly"]
    )
    fetch_times_df = daily_df.select("fetched_at").unionByName(
        hourly_df.select("fetched_at")
    )
    cutoff = fetch_times_df.agg(
        (F.max("fetched_at") - lit(timedelta(days=new_days))).cast("string")
    ).first()[0]

    replace_table(
        parse_matches(spark.read.parquet(f"{data_dir}/match_log.parquet")),
        matches_table,
        output_dir,
    )
    replace_table(
        spark.read.parquet(f"{data_dir}/city_rules.parquet"), rules_table, output_dir
    )
    date_range = tournament_date_range(spark.table(matches_table))
    replace_table(
        city_weather(spark, data_dir, date_range, fetched_before=cutoff),
        weather_table,
        output_dir,
    )
    define_enriched_view(spark, view, matches_table, weather_table, rules_table)
    logger.info(
        "The view %s reads the tables %s, %s and %s",
        view,
        matches_table,
        weather_table,
        rules_table,
    )

    before_names = {name: f"{name}_before" for name in MEASURES}
    before_df = materialize(
        spark.table(view)
        .select("match_id", *MEASURES)
        .withColumnsRenamed(before_names),
        "view-before",
    )
    update_weather(city_weather(spark, data_dir, date_range), weather_table)
    has_changed = array(*MEASURES) != array(*before_names.values())
    columns = [
        "match_id",
        "target_city",
        "estimated_match_date",
        *before_names.values(),
        *MEASURES,
    ]
    comparison_df = (
        spark.table(view)
        .join(before_df, "match_id")
        .select(*columns, has_changed.alias("changed"))
    )
    comparison_df.write.mode("overwrite").parquet(f"{output_dir}/weather_changes")
    return spark.read.parquet(f"{output_dir}/weather_changes")
