"""Full builds: the end-to-end pipeline from match files to model scores, and the base tables of the enriched view."""

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from matchform.models.outcome import DEFAULT_SETTINGS, BoostingSettings, store_model
from matchform.operators.features import (
    STORED_FEATURE_SCHEMA,
    count_missing_ranks,
    store_features,
)
from matchform.operators.ordering import with_global_row_index
from matchform.operators.training_set import (
    MODEL_INPUTS,
    write_label_balance,
    to_training_set,
)
from matchform.operators.weather import (
    CITY_WEATHER_SCHEMA,
    ENRICHED_COLUMNS,
    ENRICHED_VIEW,
    MEASURES,
    build_city_weather,
    city_weather,
    days_without_weather,
    enrich_match_records,
    write_city_weather,
    tournament_date_range,
)
from matchform.plans.live_view import define_enriched_view, replace_table
from matchform.sources.match_files import (
    combine_files,
    load_match_files,
    file_checksums,
)
from matchform.sources.match_log import MATCH_COLUMNS, parse_matches
from matchform.sources.scratch import checkpointed, scratch_scoped, new_output_dir
from matchform.sources.storage import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    list_completed_outputs,
    read_signature,
    require_columns,
    table_checksum,
    write_signature,
)

logger = logging.getLogger(__name__)

# Input tables that each stage reads in addition to upstream outputs. Stages are named after their output directory.
STAGE_TABLES = {
    "matches": [],
    "city_weather": ["city_stations", "station_daily", "station_hourly"],
    "enriched_matches": ["city_rules", "host_countries"],
    "player_features": [],
    "training_set": [],
    "model_scores": [],
}
STAGES = list(STAGE_TABLES)

MATCH_TABLE = "stored_matches"
WEATHER_TABLE = "stored_city_weather"
RULE_TABLE = "stored_city_rules"


def compute_stage_signatures(
    files_df: DataFrame, data_dir: str, settings: BoostingSettings
) -> dict[str, str]:
    """Return a hash of each stage's direct and upstream inputs. Files are hashed by name, content and timestamp."""
    digest = hashlib.sha256(table_checksum(file_checksums(files_df)).encode())
    signatures = {}
    for stage, table_names in STAGE_TABLES.items():
        for name in table_names:
            table_df = files_df.sparkSession.read.parquet(f"{data_dir}/{name}.parquet")
            digest.update(f"{name} {table_checksum(table_df)}".encode())
        if stage == "model_scores":
            digest.update(repr(settings).encode())
        signatures[stage] = digest.hexdigest()
    return signatures


def pending_stages(
    spark: SparkSession, output_dir: str, signatures: Mapping[str, str] | None = None
) -> list[str]:
    """Return all stages from the first that is incomplete, older than its predecessor or has a signature mismatch."""
    completion_times = dict(list_completed_outputs(spark, output_dir))
    upstream_time = 0
    for index, stage in enumerate(STAGES):
        is_stale = (
            signatures
            and read_signature(spark, f"{output_dir}/{stage}") != signatures[stage]
        )
        if is_stale or completion_times.get(stage, -1) < upstream_time:
            return STAGES[index:]
        upstream_time = completion_times[stage]
    return []


@scratch_scoped
def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    match_folder: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw match files and station readings to model scores; return one row of counts and metrics.

    Each stage writes its output and reports under ``output_dir``, where the next stage reads them. A rerun with the
    same directory resumes from the first stage that is incomplete or whose inputs or settings have changed.
    If ``match_folder`` is set, its CSV files are read instead of the ``match_files`` table.
    """
    output_dir = output_dir or new_output_dir(spark, "full-build")
    files_df = load_match_files(spark, data_dir, match_folder)
    signatures = compute_stage_signatures(files_df, data_dir, settings)
    pending = pending_stages(spark, output_dir, signatures)
    logger.info("Stages to run: %s", ", ".join(pending) or "none")
    # Invalidate signatures first: a stage writes several outputs and must not look complete after a partial overwrite.
    for stage in dict(list_completed_outputs(spark, output_dir)).keys() & pending:
        write_signature(spark, f"{output_dir}/{stage}", "")

    if "matches" in pending:
        records_df = combine_files(files_df, output_dir).drop("extras")
        indexed_df = with_global_row_index(
            records_df, ["file_name", "record_number"]
        ).withColumnRenamed("position", "match_id")
        indexed_df.drop("row_count").write.mode("overwrite").parquet(
            f"{output_dir}/matches"
        )
        files_df.select("file_name", "received_at").write.mode("overwrite").parquet(
            f"{output_dir}/files_read"
        )
        write_signature(spark, f"{output_dir}/matches", signatures["matches"])
    matches_df = spark.read.parquet(f"{output_dir}/matches")
    require_columns(
        matches_df,
        ["match_id", *MATCH_COLUMNS, "clean_tourney_date"],
        "the combined matches",
    )

    if "city_weather" in pending:
        stations_df = spark.read.parquet(f"{data_dir}/city_stations.parquet")
        weather_df = checkpointed(
            city_weather(spark, data_dir, tournament_date_range(matches_df))
        )
        write_city_weather(weather_df, stations_df, output_dir, even_if_empty=True)
        write_signature(spark, f"{output_dir}/city_weather", signatures["city_weather"])
    weather_df = (
        spark.read.schema(CITY_WEATHER_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(f"{output_dir}/city_weather")
    )

    if "enriched_matches" in pending:
        rules_df = spark.read.parquet(f"{data_dir}/city_rules.parquet")
        hosts_df = spark.read.parquet(f"{data_dir}/host_countries.parquet")
        enrich_match_records(matches_df, rules_df, weather_df, hosts_df).write.mode(
            "overwrite"
        ).parquet(f"{output_dir}/enriched_matches")
        write_signature(
            spark, f"{output_dir}/enriched_matches", signatures["enriched_matches"]
        )
    enriched_df = spark.read.parquet(f"{output_dir}/enriched_matches")
    require_columns(
        enriched_df, [*ENRICHED_COLUMNS, "tourney_ioc"], "the enriched matches"
    )

    if "player_features" in pending:
        store_features(enriched_df, output_dir)
        count_missing_ranks(enriched_df).write.mode("overwrite").parquet(
            f"{output_dir}/missing_ranks"
        )
        write_signature(
            spark, f"{output_dir}/player_features", signatures["player_features"]
        )
    features_df = (
        spark.read.schema(STORED_FEATURE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(f"{output_dir}/player_features")
    )

    if "training_set" in pending:
        training_set_df = to_training_set(features_df)
        training_set_df.write.mode("overwrite").parquet(f"{output_dir}/training_set")
        write_label_balance(training_set_df, output_dir)
        write_signature(spark, f"{output_dir}/training_set", signatures["training_set"])
    training_set_df = spark.read.parquet(f"{output_dir}/training_set")
    require_columns(
        training_set_df,
        ["match_id", "split", "p1_won", "p1_is_underdog", *MODEL_INPUTS],
        "the training set",
    )

    if "model_scores" in pending:
        store_model(training_set_df, output_dir, settings)
        write_signature(spark, f"{output_dir}/model_scores", signatures["model_scores"])
    scores_df = spark.read.parquet(f"{output_dir}/model_scores")

    row_counts = {
        "combined_rows": matches_df.count(),
        "weather_rows": weather_df.count(),
        "enriched_rows": enriched_df.count(),
        "matches_with_weather": enriched_df.dropna(subset=MEASURES).count(),
        "feature_rows": features_df.count(),
        "train_rows": training_set_df.filter(col("split") == "train").count(),
        "test_rows": training_set_df.filter(col("split") == "test").count(),
    }
    # A global aggregation returns one row even if there was no training data and the scores are empty.
    return scores_df.agg(
        *[lit(count).cast("long").alias(name) for name, count in row_counts.items()],
        F.max("accuracy").alias("accuracy"),
        F.max("log_loss").alias("log_loss"),
    )


@scratch_scoped
def sync_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the match and weather tables, recreate the enriched view over them, and return a summary of each.

    The tables are external tables in the session catalog, located under ``output_dir``, and the view rereads them on
    every query. The city mapping audit, missing weather audit and ``table_summary`` are written to the same directory.
    Every step overwrites its output, so an interrupted job can safely be rerun.
    """
    output_dir = output_dir or new_output_dir(spark, "stored-tables")
    spark.catalog.dropTempView(ENRICHED_VIEW)

    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    replace_table(parse_matches(log_df), MATCH_TABLE, output_dir)
    replace_table(
        spark.read.parquet(f"{data_dir}/city_rules.parquet"), RULE_TABLE, output_dir
    )

    # The CSV is not overwritten when there are no readings, so avoid loading stale output from a previous run.
    weather_df = build_city_weather(spark, data_dir, output_dir)
    if not weather_df.isEmpty():
        weather_df = (
            spark.read.schema(CITY_WEATHER_SCHEMA)
            .options(**CSV_READ_OPTIONS)
            .csv(f"{output_dir}/city_weather")
        )
    replace_table(weather_df, WEATHER_TABLE, output_dir)

    matches_df = spark.table(MATCH_TABLE)
    weather_df = spark.table(WEATHER_TABLE)
    define_enriched_view(
        spark, ENRICHED_VIEW, MATCH_TABLE, WEATHER_TABLE, RULE_TABLE, temporary=True
    )
    enriched_df = spark.table(ENRICHED_VIEW)
    for row in enriched_df.select(
        "match_id", "tourney_name", "target_city", "estimated_match_date", *MEASURES
    ).take(5):
        logger.info("From the view: %s", row.asDict())

    # Checkpoint the aggregate so that both audits and the summary share a single pass over the view.
    group_columns = [
        "tourney_name",
        "target_city",
        "indoor",
        "estimated_match_date",
        *MEASURES,
    ]
    tournament_days_df = checkpointed(enriched_df.groupBy(*group_columns).count())

    city_mapping_df = (
        tournament_days_df.filter(col("indoor") == "O")
        .groupBy("tourney_name", "target_city")
        .agg(F.sum("count").alias("matches"))
        .orderBy(asc_nulls_last("tourney_name"))
    )
    city_mapping_df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{output_dir}/city_mapping_audit"
    )
    missing_weather_df = days_without_weather(tournament_days_df)
    missing_weather_df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{output_dir}/missing_weather_audit"
    )

    daily_counts = {
        "matches": matches_df.groupBy(col("clean_tourney_date").alias("day")).count(),
        "weather": weather_df.groupBy(col("weather_date").alias("day")).count(),
        "enriched": tournament_days_df.withColumnRenamed("estimated_match_date", "day"),
    }
    match_summary_df, weather_summary_df, view_summary_df = (
        counts_df.agg(
            lit(name).alias("object_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(col("day").isNull(), col("count"))).alias("undated_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        for name, counts_df in daily_counts.items()
    )
    summary_df = (
        match_summary_df.unionByName(weather_summary_df)
        .unionByName(view_summary_df)
        .fillna(0)
    )
    summary_df.write.mode("overwrite").parquet(f"{output_dir}/table_summary")
    return spark.read.parquet(f"{output_dir}/table_summary")
