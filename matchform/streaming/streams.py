"""Streaming jobs that incrementally update tables from match files, match records and station readings.

Each job processes all files added since its last run, in micro-batches of ``files_per_batch`` files, then
stops and returns its table. Rerun it with the same ``output_dir`` to resume from its checkpoint. The table is
empty until the first file arrives.

Results can arrive years late and must never be dropped, so no job uses a watermark. Replaying a micro-batch after
a restart is idempotent: appends go to a per-batch directory, and upserts use the batch ID as their version.

A file source requires a directory or a glob pattern. Source paths use the glob ``{name}``, so a table can be
either a directory of Parquet files or a single file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    sort_array,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
    year,
)

from matchform.operators.matches import (
    FIRST_MAIN_DRAW_ROUND,
    HISTORY_ORDER,
    UNRANKED,
    clean,
    to_timeline,
)
from matchform.operators.skew import salted_join
from matchform.operators.weather import (
    MEASURES,
    WEATHER_FLAGS,
    city_weather,
    enrich_match_records,
    aggregate_hourly_readings,
    with_weather_flags,
)
from matchform.plans.incremental import merge_readings
from matchform.sources.match_files import parse_files
from matchform.sources.match_log import (
    AGE_COLUMNS,
    MATCH_COLUMNS,
    MATCH_KEY_COLUMNS,
    parse_matches,
)
from matchform.sources.scratch import (
    checkpointed,
    scratch_scoped,
    new_output_dir,
    scratch_scope,
)
from matchform.sources.storage import KeyedTable, list_completed_outputs

MATCH_LOG_SCHEMA = ", ".join(
    [
        "match_id bigint",
        *[
            f"{name} {'double' if name in AGE_COLUMNS else 'string'}"
            for name in MATCH_COLUMNS
        ],
        "received_at timestamp_ntz",
    ]
)
MATCH_FILES_SCHEMA = "file_name string, received_at timestamp_ntz, content string"
STATION_HOURLY_SCHEMA = "station_id string, time timestamp_ntz, temp double, wspd double, fetched_at timestamp_ntz"
MATCH_WEATHER_SCHEMA = ", ".join(
    [
        "match_id bigint, target_city string, estimated_match_date date",
        *[f"{name} double" for name in MEASURES],
        *[f"{name} int" for name in WEATHER_FLAGS],
    ]
)

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

FILES_PER_BATCH = 10_000

# By default a file source ignores files more than a week older than the newest one it has seen, and infers
# partition columns from the subdirectories of a partitioned table, such as the imported log.
SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}

# A result received more than this many days after the match counts as late.
LATE_REPORT_DAYS = 14


def stream_match_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse each new match file using its own header and append its records to the master table.

    The ``match_records`` table is partitioned by ``outcome``, so rejected records are quarantined, with their
    file name and raw text, in the same commit as the accepted ones.
    """
    output_dir = output_dir or new_output_dir(spark, "match-file-stream")
    files = (
        spark.readStream.schema(MATCH_FILES_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, **SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{match_files.parquet}}")
    )
    outcome = when(col("rejected_record").isNull(), "accepted").otherwise("rejected")
    records = parse_files(files).withColumn("outcome", outcome)
    query = (
        records.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("checkpointLocation", f"{output_dir}/checkpoints/match_records")
        .trigger(availableNow=True)
        .start(f"{output_dir}/match_records")
    )
    query.awaitTermination()

    stored_records = spark.read.schema(records.schema).parquet(
        f"{output_dir}/match_records"
    )
    return stored_records.filter(col("outcome") == "accepted").select(
        "file_name", *MATCH_COLUMNS
    )


@scratch_scoped
def stream_enrich_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich new matches with city, estimated date, weather and flags, and append them to ``match_weather``.

    The date range of the matches is not known in advance, so the weather lookup covers all dates. It is built once
    per run, not once per micro-batch.
    """
    output_dir = output_dir or new_output_dir(spark, "enrichment-stream")
    table_dir = f"{output_dir}/match_weather"
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    weather = checkpointed(city_weather(spark, data_dir))
    match_log = (
        spark.readStream.schema(MATCH_LOG_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, **SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{match_log.parquet}}")
    )

    @scratch_scope(spark)
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched = with_weather_flags(
            enrich_match_records(parse_matches(batch_df), rules, weather)
        )
        enriched = enriched.select(
            "match_id", "target_city", "estimated_match_date", *MEASURES, *WEATHER_FLAGS
        )
        enriched.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    query = (
        match_log.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/match_weather")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    committed_paths = [
        f"{table_dir}/{name}" for name, _ in list_completed_outputs(spark, table_dir)
    ]
    return spark.read.schema(MATCH_WEATHER_SCHEMA).parquet(*committed_paths)


def stream_hourly_to_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate hourly readings into the ``station_days`` table of daily weather, hot hours and windy hours.

    A revised reading can lower a day's maximum, which a running aggregate cannot retract. The current
    ``hourly_readings`` are therefore also stored, and each day affected by a micro-batch is recomputed from them.
    They are partitioned by month, and only the affected months are read.
    """
    output_dir = output_dir or new_output_dir(spark, "weather-stream")
    readings = (
        spark.readStream.schema(STATION_HOURLY_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, **SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{station_hourly.parquet}}")
    )
    month = year("time") * 100 + F.month("time")
    daily_schema = aggregate_hourly_readings(readings).schema
    hourly = KeyedTable(
        spark,
        f"{output_dir}/hourly_readings",
        ["station_id", "time"],
        readings.schema,
        month,
    )
    daily = KeyedTable(
        spark,
        f"{output_dir}/station_days",
        ["station_id", "weather_date"],
        daily_schema,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_readings(hourly, batch_df, batch_id)
        affected_days = batch_df.select(
            "station_id", to_date("time").alias("weather_date")
        ).distinct()
        current_readings = hourly.read(near=batch_df).withColumn(
            "weather_date", to_date("time")
        )
        daily.upsert(
            aggregate_hourly_readings(
                current_readings.join(affected_days, daily.keys, "left_semi")
            ),
            batch_id,
        )

    query = (
        readings.writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/station_days")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    hourly.vacuum()
    daily.vacuum()
    return daily.read()


def stream_latest_match_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each match, with its delivery count, into the ``match_versions`` table.

    The most recently received record is kept, however late it arrives. State holds one small row per match, so it is
    stored on disk in RocksDB unless the session sets another provider. In return, micro-batches need no table lookup.
    """
    output_dir = output_dir or new_output_dir(spark, "match-version-stream")
    match_log = (
        spark.readStream.schema(MATCH_LOG_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, **SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{match_log.parquet}}")
    )
    version = struct(
        "received_at", "match_id", "winner_name", "loser_name", "score", "minutes"
    )
    latest_versions = (
        parse_matches(match_log)
        .withColumn("players", sort_array(array("winner_name", "loser_name")))
        .groupBy(*MATCH_KEY_COLUMNS)
        .agg(F.max(version).alias("latest"), count("*").alias("deliveries"))
        .select(*MATCH_KEY_COLUMNS, "latest.*", "deliveries")
    )
    table = KeyedTable(
        spark, f"{output_dir}/match_versions", MATCH_KEY_COLUMNS, latest_versions.schema
    )
    writer = (
        latest_versions.writeStream.outputMode("update")
        .foreachBatch(table.upsert)
        .option("checkpointLocation", f"{output_dir}/checkpoints/match_versions")
        .trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the original setting can be restored right afterwards.
    original_provider = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, original_provider or ROCKSDB_STATE_STORE)
    try:
        query = writer.start()
    finally:
        if original_provider is None:
            spark.conf.unset(STATE_STORE_CONF)
    query.awaitTermination()
    table.vacuum()
    return table.read().select(
        "match_id",
        "tourney_id",
        "match_num",
        "round",
        "winner_name",
        "loser_name",
        "score",
        "minutes",
        "deliveries",
    )


def stream_weekly_upsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of main-draw matches, upsets and late reports per week and surface in ``weekly_upsets``.

    Late reports are attributed to the week the match was played. State holds three counts per week and surface.
    """
    output_dir = output_dir or new_output_dir(spark, "weekly-upset-stream")
    match_log = (
        spark.readStream.schema(MATCH_LOG_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, **SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{match_log.parquet}}")
    )
    match_date = col("estimated_match_date")
    weekly_stats = (
        clean(parse_matches(match_log))
        .filter(col("round_num") >= FIRST_MAIN_DRAW_ROUND)
        .groupBy(
            date_sub(match_date, weekday(match_date)).alias("week_start"), "surface"
        )
        .agg(
            count("*").alias("matches"),
            count_if(col("winner_rank") > col("loser_rank")).alias("upsets"),
            count_if(datediff("received_at", match_date) > LATE_REPORT_DAYS).alias(
                "late_matches"
            ),
        )
        .withColumn("upset_rate", col("upsets") / col("matches"))
    )
    table = KeyedTable(
        spark,
        f"{output_dir}/weekly_upsets",
        ["week_start", "surface"],
        weekly_stats.schema,
    )
    query = (
        weekly_stats.writeStream.outputMode("update")
        .foreachBatch(table.upsert)
        .option("checkpointLocation", f"{output_dir}/checkpoints/weekly_upsets")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table.vacuum()
    return table.read()


def stream_player_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each player's current form in the ``player_form`` table, allowing out-of-order results.

    Counts, sums, minima and maxima merge in any order. Win streaks do not, because a late-arriving loss can break one
    at any point. ``streak_wins`` therefore stores the wins in each active streak, and a loss deletes the earlier ones.
    A batch writes only its own wins, deletions and players, reads only their buckets, and never collects a player's
    full history in one place.
    """
    output_dir = output_dir or new_output_dir(spark, "player-form-stream")
    match_log = (
        spark.readStream.schema(MATCH_LOG_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, **SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{match_log.parquet}}")
    )

    # Convert each input row to a partial aggregate over a single match.
    sort_key = struct(*HISTORY_ORDER)
    timeline = to_timeline(clean(parse_matches(match_log))).filter(
        col("player").isNotNull()
    )
    partial_aggregates = timeline.select(
        "player",
        lit(1).cast("long").alias("matches"),
        col("match_won").cast("long").alias("wins"),
        col("rank").cast("long").alias("rank_sum"),
        col("rank").isNotNull().cast("long").alias("ranked_matches"),
        col("rank").alias("best_rank"),
        struct(sort_key.alias("place"), "estimated_match_date", "minutes").alias(
            "last_match"
        ),
        when(col("match_won") == 0, sort_key).alias("last_loss"),
        when(col("injury_loss") == 1, col("estimated_match_date")).alias(
            "last_injury_date"
        ),
    )
    form_schema = partial_aggregates.withColumn("win_streak", col("wins")).schema
    win_schema = partial_aggregates.select("player", "last_match.place").schema
    table = KeyedTable(
        spark,
        f"{output_dir}/player_form",
        ["player"],
        form_schema,
        bucket_by=["player"],
    )
    streak_wins = KeyedTable(
        spark,
        f"{output_dir}/streak_wins",
        ["player", "place"],
        win_schema,
        bucket_by=["player"],
    )

    @scratch_scope(spark)
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            return
        batch_df = checkpointed(batch_df)
        aggregates = batch_df.unionByName(
            table.read_matching(batch_df).drop("win_streak")
        )
        merged = aggregates.groupBy("player").agg(
            *[
                F.sum(name).alias(name)
                for name in ["matches", "wins", "rank_sum", "ranked_matches"]
            ],
            *[
                F.max(name).alias(name)
                for name in ["last_match", "last_loss", "last_injury_date"]
            ],
            F.min("best_rank").alias("best_rank"),
        )
        updated_players = checkpointed(merged)

        def flag_active_streak_wins(wins: DataFrame) -> DataFrame:
            wins = salted_join(
                wins,
                updated_players.select("player", "last_loss"),
                ["player"],
                spread_by=["place"],
            )
            is_open = col("last_loss").isNull() | (col("place") > col("last_loss"))
            return checkpointed(
                wins.select("player", "place", is_open.alias("is_open"))
            )

        new_wins = flag_active_streak_wins(
            batch_df.filter(col("wins") == 1).select("player", "last_match.place")
        )
        stale_wins = flag_active_streak_wins(
            streak_wins.read(near=updated_players)
        ).filter(~col("is_open"))
        streak_wins.upsert(
            new_wins.filter(col("is_open")).drop("is_open"),
            batch_id,
            deletions=stale_wins,
        )
        streaks = (
            streak_wins.read(near=updated_players)
            .groupBy("player")
            .agg(count("*").alias("win_streak"))
        )
        table.upsert(
            checkpointed(
                updated_players.join(streaks, "player", "left").fillna(
                    {"win_streak": 0}
                )
            ),
            batch_id,
        )

    query = (
        partial_aggregates.writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/player_form")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    streak_wins.vacuum()
    table.vacuum()
    return table.read().select(
        "player",
        "matches",
        "wins",
        coalesce(try_divide("rank_sum", "ranked_matches"), lit(UNRANKED)).alias(
            "avg_career_rank"
        ),
        coalesce("best_rank", lit(UNRANKED)).alias("career_high_rank"),
        col("last_match.estimated_match_date").alias("last_match_date"),
        col("last_match.minutes").alias("last_match_minutes"),
        "win_streak",
        "last_injury_date",
    )
