"""Point-in-time player features: rank history, rest, form, head-to-head record and win rates by weather.

Features are computed on the timeline, which has one row per player and match. They use only the player's prior
rows, except for the current rank, which is known before the match. Qualifying matches are included in the history,
player names are matched exactly, and rows with a null player get default values.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from matchform.functions.columns import finite_or_null
from matchform.operators.cities import with_city
from matchform.operators.history import (
    with_prior_aggregates,
    with_history_features,
    with_rolling_min,
)
from matchform.operators.matches import (
    CLEAN_COLUMNS,
    FINAL_ROUND,
    FIRST_MAIN_DRAW_ROUND,
    HISTORY_ORDER,
    MATCH_ORDER,
    UNRANKED,
    clean,
    to_timeline,
)
from matchform.operators.ordering import with_global_row_index
from matchform.operators.skew import salted_join
from matchform.operators.weather import (
    WEATHER_FLAGS,
    city_weather,
    enrich_match_records,
    load_enriched_log,
    tournament_date_range,
    with_weather_flags,
)
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import (
    checkpointed,
    scratch_scoped,
    new_output_dir,
    new_scratch_dir,
    materialize,
)
from matchform.sources.storage import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

logger = logging.getLogger(__name__)

# Default feature values for players with no relevant history.
DEFAULT_WIN_RATE = 0.5
DEFAULT_REST_DAYS = 30
NEVER_INJURED_DAYS = 9999

ROW_KEY = ["match_id", "match_won"]

# Timeline columns required by every feature step, followed by step-specific input columns.
HISTORY_KEY = ["player", *HISTORY_ORDER]
CAREER_COLUMNS = ["estimated_match_date", "rank", "minutes", "injury_loss"]
TOURNAMENT_COLUMNS = [
    "tourney_id",
    "round_num",
    "minutes",
    "sets_dropped_this_match",
    "beaten_opponent_rank",
]
VENUE_COLUMNS = ["target_city", "tourney_ioc", *WEATHER_FLAGS]

TIMELINE_COLUMNS = {
    "match_id": "bigint",
    "match_won": "int",
    "player": "string",
    "opponent": "string",
    "estimated_match_date": "date",
    "match_year": "int",
    "tourney_id": "string",
    "surface": "string",
    "round_num": "int",
    "minutes": "int",
    "rank": "int",
    "opponent_rank": "int",
    "age": "double",
    "opponent_age": "double",
    "opponent_hand": "string",
    "player_ioc": "string",
    "sets_dropped_this_match": "int",
    "injury_loss": "int",
}

# Features derived from match results only.
RESULT_FEATURES = {
    "avg_career_rank": "double",
    "career_high_rank": "int",
    "days_since_career_high": "int",
    "days_since_last_match": "int",
    "time_on_court_last_match": "int",
    "time_on_court_this_tournament": "bigint",
    "sets_dropped_this_tournament": "bigint",
    "best_win_this_tournament": "int",
    "matches_on_surface_this_season": "bigint",
    "surface_win_pct": "double",
    "surface_win_streak": "bigint",
    "win_pct_against_opponent_hand": "double",
    "h2h_wins": "bigint",
    "h2h_total_matches": "bigint",
    "h2h_win_pct": "double",
    "main_draw_wins_last_tournament": "bigint",
    "days_since_last_injury": "int",
    "best_win_last_30_days": "int",
}
FEATURE_TABLE_COLUMNS = {
    **TIMELINE_COLUMNS,
    "target_city": "string",
    **dict.fromkeys(WEATHER_FLAGS, "int"),
    **RESULT_FEATURES,
    "extreme_heat_win_pct": "double",
    "hot_weather_win_pct": "double",
    "windy_weather_win_pct": "double",
    "is_home_ground": "int",
}

# The stored table also includes intermediate columns used to derive some features.
STORED_FEATURE_COLUMNS = {
    "match_row_id": "bigint",
    **FEATURE_TABLE_COLUMNS,
    "career_high_date": "date",
    "previous_match_date": "date",
    "last_injury_date": "date",
    "tourney_ioc": "string",
    "beaten_opponent_rank": "int",
}
STORED_FEATURE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in STORED_FEATURE_COLUMNS.items()
)

# Keeps a small feature table from being written as one tiny file per shuffle partition.
MIN_MATCHES_PER_FILE = 1_000

# Caps the partition size so each file's sort fits in memory, even with few shuffle partitions.
MAX_MATCHES_PER_FILE = 250_000


def _win_rate(wins: Column | str, matches: Column | str) -> Column:
    return coalesce(try_divide(wins, matches), lit(DEFAULT_WIN_RATE))


def add_career_form(rows: DataFrame) -> DataFrame:
    """Add career-level features: prior match count, rank history, rest and days since the last injury.

    The average and career-high ranks include the current rank, and tying the career high updates its date. An
    injury is a loss by retirement or walkover.
    """
    match_date = col("estimated_match_date")
    rank = when(col("player").isNotNull(), col("rank"))
    is_ranked = rank.isNotNull().cast("int")
    # The minimum of this struct is the best rank, with ties broken by the most recent day.
    rank_key = when(
        rank.isNotNull(),
        struct(rank.alias("rank"), (-col("day_number")).alias("minus_day")),
    )
    rows = with_prior_aggregates(
        rows,
        total={"prior_matches": lit(1), "rank_sum": rank, "ranked_matches": is_ranked},
        lowest={"peak": rank_key},
        latest={
            "previous_match_date": match_date,
            "time_on_court_last_match": col("minutes"),
            "last_injury_date": when(col("injury_loss") == 1, match_date),
        },
    )

    mean_rank = try_divide(
        col("rank_sum") + coalesce(rank, lit(0)), col("ranked_matches") + is_ranked
    )
    career_high = least("peak", rank_key)
    career_high_date = date_from_unix_date(-career_high["minus_day"])
    return rows.withColumns(
        {
            "avg_career_rank": coalesce(mean_rank, lit(UNRANKED)),
            "career_high_rank": coalesce(career_high["rank"], lit(UNRANKED)),
            "career_high_date": career_high_date,
            "days_since_career_high": coalesce(
                datediff(match_date, career_high_date), lit(0)
            ),
            "days_since_last_match": coalesce(
                datediff(match_date, "previous_match_date"), lit(DEFAULT_REST_DAYS)
            ),
            "time_on_court_last_match": coalesce("time_on_court_last_match", lit(0)),
            "days_since_last_injury": coalesce(
                datediff(match_date, "last_injury_date"), lit(NEVER_INJURED_DAYS)
            ),
        }
    ).drop("rank_sum", "ranked_matches", "peak")


def add_tournament_load(rows: DataFrame) -> DataFrame:
    """Add the match count, main-draw wins, minutes, sets dropped and best rank beaten earlier in this tournament."""
    rows = with_prior_aggregates(
        rows,
        same=["tourney_id"],
        total={
            "tournament_matches": lit(1),
            "tournament_wins": when(
                col("round_num") >= FIRST_MAIN_DRAW_ROUND, col("match_won")
            ),
            "time_on_court_this_tournament": col("minutes"),
            "sets_dropped_this_tournament": col("sets_dropped_this_match"),
        },
        lowest={"best_win_this_tournament": col("beaten_opponent_rank")},
    )
    return rows.fillna({"best_win_this_tournament": UNRANKED})


def add_tournament_form(rows: DataFrame) -> DataFrame:
    """Add current tournament load features and the player's main-draw wins in the previous tournament.

    Those wins are counted as of the player's first match in the current tournament. Estimated dates can make
    tournaments overlap, so using the previous tournament's final total could leak future results.
    """
    has_tournament = col("tourney_id").isNotNull()
    is_main_draw_win = (
        has_tournament
        & (col("match_won") == 1)
        & (col("round_num") >= FIRST_MAIN_DRAW_ROUND)
    )
    rows = add_tournament_load(rows)
    rows = with_prior_aggregates(
        rows,
        latest={
            "wins_after_previous_match": col("tournament_wins")
            + is_main_draw_win.cast("int")
        },
    )

    # Take the value at the player's first row in the tournament and forward-fill it to later rows.
    wins_at_entry = when(
        has_tournament & (col("tournament_matches") == 0),
        col("wins_after_previous_match"),
    )
    rows = with_prior_aggregates(
        rows, same=["tourney_id"], latest={"wins_on_arrival": wins_at_entry}
    )
    rows = rows.withColumn(
        "main_draw_wins_last_tournament",
        coalesce(wins_at_entry, "wins_on_arrival", lit(0)),
    )
    return rows.drop(
        "tournament_matches",
        "tournament_wins",
        "wins_after_previous_match",
        "wins_on_arrival",
    )


def add_surface_form(rows: DataFrame) -> DataFrame:
    """Add the player's win rate, win streak and season match count on the current surface.

    The streak is the running win count minus its value at the last loss. Likewise, the season count is the
    running match count minus its value at the start of the season, which avoids an extra sort by season.
    """
    won = col("match_won")
    wins = col("surface_wins")
    matches = col("surface_matches")
    rows = with_prior_aggregates(
        rows,
        same=["surface"],
        total={"surface_matches": lit(1), "surface_wins": won},
        latest={"previous_year": col("match_year")},
    )
    season_offset = when(~col("match_year").eqNullSafe(col("previous_year")), matches)
    offsets = {
        "wins_at_last_loss": when(won == 0, wins),
        "matches_before_season": season_offset,
    }
    rows = with_prior_aggregates(rows, same=["surface"], latest=offsets)
    return rows.withColumns(
        {
            "matches_on_surface_this_season": matches
            - coalesce(season_offset, "matches_before_season", lit(0)),
            "surface_win_pct": _win_rate(wins, matches),
            "surface_win_streak": wins - coalesce("wins_at_last_loss", lit(0)),
        }
    ).drop("surface_matches", "surface_wins", "previous_year", *offsets)


def add_opponent_hand_form(rows: DataFrame) -> DataFrame:
    """Add the player's prior win rate against opponents with the current opponent's handedness."""
    rows = with_prior_aggregates(
        rows,
        same=["opponent_hand"],
        total={"hand_matches": lit(1), "hand_wins": col("match_won")},
    )
    rows = rows.withColumn(
        "win_pct_against_opponent_hand", _win_rate("hand_wins", "hand_matches")
    )
    return rows.drop("hand_matches", "hand_wins")


def add_head_to_head(rows: DataFrame) -> DataFrame:
    """Add the player's prior wins, match count and win rate against the current opponent."""
    rows = with_prior_aggregates(
        rows,
        same=["opponent"],
        total={"h2h_wins": col("match_won"), "h2h_total_matches": lit(1)},
    )
    return rows.withColumn("h2h_win_pct", _win_rate("h2h_wins", "h2h_total_matches"))


def add_best_recent_win(rows: DataFrame) -> DataFrame:
    """Add the best opponent rank beaten in the previous 30 days, excluding the match day."""
    rows = with_rolling_min(
        rows, "best_win_last_30_days", col("beaten_opponent_rank"), days=30
    )
    return rows.fillna({"best_win_last_30_days": UNRANKED})


def add_weather_form(rows: DataFrame) -> DataFrame:
    """Add a win rate per weather flag, over prior matches with the same flag value (1 or 0) as the current match.

    Unflagged counts are derived by subtracting flagged counts from the overall totals, which avoids a sort per flag.
    """
    won = col("match_won")
    totals = {"all_matches": lit(1), "all_wins": won}
    for flag in WEATHER_FLAGS:
        totals |= {f"{flag}_matches": col(flag), f"{flag}_wins": col(flag) * won}
    rows = with_prior_aggregates(rows, total=totals)

    rates = {}
    for flag in WEATHER_FLAGS:
        wins = col(f"{flag}_wins")
        matches = col(f"{flag}_matches")
        flagged_rate = _win_rate(wins, matches)
        unflagged_rate = _win_rate(col("all_wins") - wins, col("all_matches") - matches)
        rates[f"{flag.removeprefix('is_')}_win_pct"] = when(
            col(flag) == 1, flagged_rate
        ).otherwise(unflagged_rate)
    return rows.withColumns(rates).drop(*totals)


def add_home_advantage(rows: DataFrame) -> DataFrame:
    """Flag rows where the player's country is the host country. The flag is 0 if either country is null."""
    return rows.withColumn(
        "is_home_ground", when(col("player_ioc") == col("tourney_ioc"), 1).otherwise(0)
    )


# Each window operator copies the row, so the steps that add the most columns run last. They also share one sort.
RESULT_FEATURE_STEPS = [
    add_opponent_hand_form,
    add_surface_form,
    add_head_to_head,
    add_tournament_form,
    add_career_form,
    add_best_recent_win,
]


def with_features(timeline: DataFrame) -> DataFrame:
    """Add all 22 features to a timeline that includes ``VENUE_COLUMNS``.

    The timeline is evaluated more than once, so its source matches should be checkpointed.
    """
    return with_history_features(
        add_home_advantage(timeline), [*RESULT_FEATURE_STEPS, add_weather_form]
    )


def load_matches_with_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, clean and checkpoint the full match log, enriched with ``VENUE_COLUMNS``."""
    hosts = spark.read.parquet(f"{source_dir}/host_countries.parquet")
    matches = with_weather_flags(
        clean(load_enriched_log(spark, source_dir, hosts))
    ).select(*CLEAN_COLUMNS, *VENUE_COLUMNS)
    return checkpointed(matches.drop("tourney_name", "indoor"))


def player_features(
    spark: SparkSession, data_dir: str, matches: DataFrame | None = None
) -> DataFrame:
    """Return the timeline of the full match log with all 22 features, without writing the feature table.

    Pass ``matches`` to reuse an existing result of :func:`load_matches_with_venues`.
    """
    matches = load_matches_with_venues(spark, data_dir) if matches is None else matches
    return with_features(to_timeline(matches, VENUE_COLUMNS)).select(
        *FEATURE_TABLE_COLUMNS
    )


def to_fixture_timeline(
    fixtures: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each scheduled match into two timeline rows with no result, one per ``side``.

    When unioned with played matches, these rows go through the same code that builds the training features. They
    sort before all played matches on the same day and never contribute to history aggregates.
    """
    is_p1 = col("side") == 1
    player_cols, opponent_cols = {}, {}
    for field in ["name", "rank", "age", "hand", "ioc"]:
        p1 = col(f"p1_{field}")
        p2 = col(f"p2_{field}")
        player_cols[field], opponent_cols[field] = when(is_p1, p1).otherwise(p2), when(
            is_p1, p2
        ).otherwise(p1)

    return fixtures.withColumn("side", explode(lit([1, 2]))).select(
        col("fixture_id").alias("match_id"),
        "side",
        player_cols["name"].alias("player"),
        opponent_cols["name"].alias("opponent"),
        col("match_date").alias("estimated_match_date"),
        year("match_date").alias("match_year"),
        "tourney_id",
        "surface",
        when(player_cols["rank"] != UNRANKED, player_cols["rank"]).alias("rank"),
        finite_or_null(player_cols["age"]).alias("age"),
        opponent_cols["hand"].alias("opponent_hand"),
        player_cols["ioc"].alias("player_ioc"),
        unix_date("match_date").alias("day_number"),
        lit(0).alias("round_order"),
        *extra_columns,
    )


def build_feature_table(
    enriched: DataFrame, in_playing_order: bool = True
) -> DataFrame:
    """Build the feature table in its stored schema, including ``match_row_id``, from host-enriched matches.

    Sorting into playing order is the largest shuffle. Pass ``in_playing_order=False`` if row order does not matter.
    """
    matches = with_weather_flags(clean(enriched)).select(*CLEAN_COLUMNS, *VENUE_COLUMNS)
    indexed = with_global_row_index(matches, MATCH_ORDER).withColumnRenamed(
        "position", "match_row_id"
    )
    total, winner_ranks, loser_ranks = indexed.agg(
        count("*"), count("winner_rank"), count("loser_rank")
    ).first()
    logger.info(
        "%d matches; %d winner and %d loser ranks missing",
        total,
        total - winner_ranks,
        total - loser_ranks,
    )
    features = with_features(
        to_timeline(indexed, ["match_row_id", *VENUE_COLUMNS])
    ).select(*STORED_FEATURE_COLUMNS)
    if not in_playing_order:
        return features

    # Derive range partitions from match_row_id. orderBy() would evaluate every window twice, once to sample bounds.
    shuffle_partitions = int(
        enriched.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    matches_per_partition = min(
        max(MIN_MATCHES_PER_FILE, total // shuffle_partitions + 1), MAX_MATCHES_PER_FILE
    )
    partition_id = (col("match_row_id") / matches_per_partition).cast("int")
    partitioned = features.repartitionById(
        total // matches_per_partition + 1, partition_id
    )
    return partitioned.sortWithinPartitions("match_row_id", "match_won")


def count_missing_ranks(matches: DataFrame) -> DataFrame:
    """Count ``missing`` ranks in parsed matches by ``side`` and ``step`` ("before" and "after" cleaning)."""
    before, after = (
        df.agg(
            *[
                count_if(isnull(f"{side}_rank")).alias(side)
                for side in ["winner", "loser"]
            ]
        )
        .unpivot([], ["winner", "loser"], "side", "missing")
        .withColumn("step", lit(step))
        for step, df in [("before", matches), ("after", clean(matches))]
    )
    return before.unionByName(after)


def store_features(enriched: DataFrame, output_dir: str) -> None:
    """Write the ``player_features`` and ``enriched_snapshot`` CSVs from matches enriched with host countries."""
    snapshot = enriched.drop("tourney_ioc")
    snapshot.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{output_dir}/enriched_snapshot"
    )
    build_feature_table(enriched).write.mode("overwrite").options(
        **CSV_WRITE_OPTIONS
    ).csv(f"{output_dir}/player_features")


@scratch_scoped
def build_player_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table and write it to the ``player_features`` CSV, along with a snapshot of its input."""
    output_dir = output_dir or new_output_dir(spark, "player-features")
    hosts = spark.read.parquet(f"{data_dir}/host_countries.parquet")
    # Materialize the log so parsing and the weather join run only once for both outputs.
    store_features(
        materialize(load_enriched_log(spark, data_dir, hosts), "enriched-matches"),
        output_dir,
    )
    features = (
        spark.read.schema(STORED_FEATURE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(f"{output_dir}/player_features")
    )
    return features.select(*FEATURE_TABLE_COLUMNS)


def player_history_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    player: str | None = None,
) -> DataFrame:
    """Write one player's full feature history to the ``player_history`` CSV for manual inspection.

    ``player`` defaults to the player with the most titles. Features depend only on a player's own rows, so
    the timeline is filtered before they are computed.
    """
    output_dir = output_dir or new_output_dir(spark, "player-history")
    matches = parse_matches(spark.read.parquet(f"{data_dir}/match_log.parquet"))
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_countries.parquet")
    weather = city_weather(spark, data_dir, tournament_date_range(matches))
    if player is None:
        finals = clean(matches).filter(
            (col("round_num") == FINAL_ROUND) & col("winner_name").isNotNull()
        )
        top_winner = (
            finals.groupBy("winner_name")
            .count()
            .orderBy(desc("count"), "winner_name")
            .first()
        )
        player = top_winner.winner_name if top_winner else None

    involves_player = (col("winner_name") == player) | (col("loser_name") == player)
    player_matches = with_weather_flags(
        clean(
            enrich_match_records(matches.filter(involves_player), rules, weather, hosts)
        )
    )
    player_rows = checkpointed(
        to_timeline(player_matches, VENUE_COLUMNS).filter(col("player") == player)
    )
    history = (
        with_features(player_rows)
        .transform(checkpointed)
        .orderBy(*HISTORY_ORDER)
        .select(*FEATURE_TABLE_COLUMNS)
    )
    history.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{output_dir}/player_history"
    )
    return history


def player_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a winner row and a loser row per match, each with its 1-based position in the player's history."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = with_history_features(
        to_timeline(clean(parse_matches(log))), [add_career_form]
    )
    position = when(col("player").isNotNull(), col("prior_matches") + 1)
    return timeline.select(*TIMELINE_COLUMNS, position.alias("history_position"))


def career_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's running average rank, career-high rank and days since that high, as of each match."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, *CAREER_COLUMNS), [add_career_form]
    )
    return features.select(
        *ROW_KEY,
        "player",
        "avg_career_rank",
        "career_high_rank",
        "career_high_date",
        "days_since_career_high",
    )


def rest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each player's previous match and that match's duration in minutes."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, *CAREER_COLUMNS), [add_career_form]
    )
    return features.select(
        *ROW_KEY,
        "player",
        "previous_match_date",
        "days_since_last_match",
        "time_on_court_last_match",
    )


def injury_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each player last lost by retirement or walkover."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, *CAREER_COLUMNS), [add_career_form]
    )
    return features.select(
        *ROW_KEY, "player", "last_injury_date", "days_since_last_injury"
    )


def tournament_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's minutes played, sets dropped and best rank beaten earlier in the current tournament."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, *TOURNAMENT_COLUMNS), [add_tournament_load]
    )
    return features.select(
        *ROW_KEY,
        "player",
        "time_on_court_this_tournament",
        "sets_dropped_this_tournament",
        "best_win_this_tournament",
        "beaten_opponent_rank",
    )


def last_tournament_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's main-draw win count in their previous tournament."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, *TOURNAMENT_COLUMNS), [add_tournament_form]
    )
    return features.select(
        *ROW_KEY, "player", "tourney_id", "main_draw_wins_last_tournament"
    )


def surface_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's pre-match season match count, win rate and win streak on the current surface."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, "surface", "match_year"), [add_surface_form]
    )
    return features.select(
        *ROW_KEY,
        "player",
        "matches_on_surface_this_season",
        "surface_win_pct",
        "surface_win_streak",
    )


def opponent_hand_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's prior win rate against opponents with the current opponent's handedness."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, "opponent_hand"), [add_opponent_hand_form]
    )
    return features.select(
        *ROW_KEY, "player", "opponent_hand", "win_pct_against_opponent_hand"
    )


def head_to_head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's prior wins, match count and win rate against the current opponent."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    features = with_history_features(
        timeline.select(*HISTORY_KEY, "opponent"), [add_head_to_head]
    )
    return features.select(
        *ROW_KEY, "player", "opponent", "h2h_wins", "h2h_total_matches", "h2h_win_pct"
    )


def best_recent_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of the best-ranked opponent each player beat in the 30 days before each match."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log)))
    results = timeline.select(
        *HISTORY_KEY, "estimated_match_date", "beaten_opponent_rank"
    )
    features = with_history_features(results, [add_best_recent_win])
    return features.select(
        *ROW_KEY, "player", "estimated_match_date", "best_win_last_30_days"
    )


def weather_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's prior win rates in the same heat and wind conditions as the current match."""
    timeline = to_timeline(
        with_weather_flags(clean(load_enriched_log(spark, data_dir))), WEATHER_FLAGS
    )
    weather_timeline = checkpointed(timeline.select(*HISTORY_KEY, *WEATHER_FLAGS))
    return with_history_features(weather_timeline, [add_weather_form]).select(
        *ROW_KEY,
        "player",
        *WEATHER_FLAGS,
        "extreme_heat_win_pct",
        "hot_weather_win_pct",
        "windy_weather_win_pct",
    )


def home_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flag per player and match indicating whether the player is competing in their home country."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_countries.parquet")
    venues = with_city(log.select("tourney_name").distinct(), rules).drop(
        "rule_priority"
    )
    # Materialize venues so Spark knows their size and can broadcast them if small, avoiding a shuffle of the log.
    venues_path = new_scratch_dir(spark, "venues")
    salted_join(
        venues, hosts, ["target_city"], spread_by=["tourney_name"], how="left"
    ).write.parquet(venues_path)
    venues = spark.read.parquet(venues_path)
    matches = clean(
        parse_matches(
            salted_join(
                log, venues, ["tourney_name"], spread_by=["match_id"], how="left"
            )
        )
    )
    return add_home_advantage(
        to_timeline(matches, ["target_city", "tourney_ioc"])
    ).select(
        *ROW_KEY, "player", "player_ioc", "target_city", "tourney_ioc", "is_home_ground"
    )


def scheduled_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both players' rest, surface form and head-to-head features as of the start of each fixture's day.

    Fixtures are unioned with played matches rather than joined to them. This avoids a per-player Cartesian product
    of fixtures and history rows.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    fixtures = spark.read.parquet(f"{data_dir}/scheduled_matches.parquet")
    played = to_timeline(clean(parse_matches(log)))
    timeline = played.unionByName(
        to_fixture_timeline(fixtures), allowMissingColumns=True
    )
    steps = [add_surface_form, add_head_to_head, add_career_form, add_best_recent_win]
    features = with_history_features(timeline, steps).filter(col("side").isNotNull())
    return features.select(
        col("match_id").alias("fixture_id"),
        "side",
        "player",
        "prior_matches",
        "days_since_last_match",
        "time_on_court_last_match",
        "surface_win_pct",
        "h2h_wins",
        "h2h_total_matches",
        "best_win_last_30_days",
    )
