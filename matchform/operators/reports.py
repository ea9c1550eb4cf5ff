"""Reports on upsets, players and rivalries.

Nearly all are plain aggregations. Spark partially aggregates before the shuffle, so a hot key, such as a placeholder
name in a third of the log's rows, costs no more than any other key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    max_by,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from matchform.operators.cities import with_city
from matchform.operators.features import (
    HISTORY_KEY,
    add_career_form,
    add_tournament_load,
    home_ground,
)
from matchform.operators.history import with_prior_aggregates, with_history_features
from matchform.operators.matches import (
    CHAMPION_ROUND,
    FIRST_MAIN_DRAW_ROUND,
    HISTORY_ORDER,
    MATCH_ORDER,
    UNRANKED,
    clean,
    to_timeline,
)
from matchform.operators.training_set import compute_feature_diffs
from matchform.operators.weather import (
    EXTREME_HEAT_CELSIUS,
    HOT_CELSIUS,
    WINDY_KMH,
    city_weather,
    load_enriched_log,
    tournament_date_range,
    with_weather,
)
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import checkpointed

# Inclusive lower bounds of the rank gap buckets.
RANK_GAP_BANDS = [1, 10, 25, 50, 100, 250, 500]


def _explode_weather_conditions(matches: DataFrame) -> DataFrame:
    """Explode each row into three, one per weather ``condition``; ``holds`` is null if the measurement is missing."""
    conditions = map_from_arrays(
        lit(["extreme_heat", "hot", "windy"]),
        array(
            col("max_temp") >= EXTREME_HEAT_CELSIUS,
            col("average_temp") >= HOT_CELSIUS,
            col("wind_speed_kmh") >= WINDY_KMH,
        ),
    )
    return matches.select("*", explode(conditions).alias("condition", "holds"))


def upsets_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upset and retirement rates of outdoor main-draw matches by heat and wind condition."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    city_rules_df = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    matches_df = parse_matches(log_df)
    weather_df = city_weather(spark, data_dir, tournament_date_range(matches_df))

    # All matches on a tournament day share the same weather, so pre-aggregate them before the weather join.
    daily_counts_df = (
        clean(matches_df)
        .filter((col("round_num") >= FIRST_MAIN_DRAW_ROUND) & (col("indoor") == "O"))
        .filter(col("winner_rank") != col("loser_rank"))
        .groupBy("tourney_name", "estimated_match_date", "indoor")
        .agg(
            count("*").alias("matches"),
            count_if(col("winner_rank") > col("loser_rank")).alias("upsets"),
            count_if("retirement_or_wo").alias("retirements"),
        )
        .transform(checkpointed)
    )
    state = when(col("holds"), "yes").when(~col("holds"), "no").otherwise("unknown")
    return (
        _explode_weather_conditions(
            with_weather(
                with_city(daily_counts_df, city_rules_df),
                weather_df,
                spread_by="tourney_name",
            )
        )
        .groupBy("condition", state.alias("state"))
        .agg(
            *[F.sum(name).alias(name) for name in ["matches", "upsets", "retirements"]]
        )
        .withColumn("upset_rate", col("upsets") / col("matches"))
        .withColumn("retirement_rate", col("retirements") / col("matches"))
    )


def upsets_by_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upset rate of main-draw matches by surface and rank gap bucket."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    matches_df = clean(parse_matches(log_df)).filter(
        (col("round_num") >= FIRST_MAIN_DRAW_ROUND)
        & (col("winner_rank") != col("loser_rank"))
    )
    rank_gap = F.abs(col("winner_rank").cast("long") - col("loser_rank"))
    gap_bucket = greatest(
        *[when(rank_gap >= lower_bound, lower_bound) for lower_bound in RANK_GAP_BANDS]
    )
    return (
        matches_df.groupBy("surface", gap_bucket.alias("gap_from"))
        .agg(
            count("*").alias("matches"),
            count_if(col("winner_rank") > col("loser_rank")).alias("upsets"),
        )
        .withColumn("upset_rate", col("upsets") / col("matches"))
    )


def biggest_upsets_per_season(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` completed upsets between ranked players by rank gap, per season and surface.

    Spark applies the row-number limit before the shuffle, so no single task receives a whole season.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    winner_rank = col("winner_rank")
    loser_rank = col("loser_rank")
    upsets_df = (
        clean(parse_matches(log_df))
        .filter(
            (col("round_num") >= FIRST_MAIN_DRAW_ROUND) & col("surface").isNotNull()
        )
        .filter(~col("retirement_or_wo"))
        .filter(
            (winner_rank > loser_rank)
            & (winner_rank != UNRANKED)
            & (loser_rank != UNRANKED)
        )
        .withColumn("rank_gap", winner_rank.cast("long") - loser_rank)
    )
    season_window = Window.partitionBy("match_year", "surface")
    upset_rank = row_number().over(
        season_window.orderBy(desc("rank_gap"), "estimated_match_date", "match_id")
    )
    top_upsets_df = upsets_df.withColumn("place", upset_rank).filter(
        col("place") <= places
    )
    return top_upsets_df.select(
        "match_year",
        "surface",
        "place",
        "match_id",
        "estimated_match_date",
        "winner_name",
        "loser_name",
        "winner_rank",
        "loser_rank",
        "rank_gap",
    )


def court_time_versus_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by a player's tournament court time and rest days relative to the opponent.

    ``extra_hours`` is the player's court time minus the opponent's, truncated to whole hours and clamped to [-4, 4].
    Every match is counted twice, once per player.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    features_df = with_history_features(
        to_timeline(clean(parse_matches(log_df))),
        [add_career_form, add_tournament_load],
    )
    feature_diffs_df = compute_feature_diffs(
        features_df, ["time_on_court_this_tournament", "days_since_last_match"]
    )

    sign = when(col("match_won") == 1, 1).otherwise(-1)
    court_hours_diff = (sign * col("time_on_court_this_tournament_edge") / 60).cast(
        "long"
    )
    rest_days_diff = sign * col("days_since_last_match_edge")
    return (
        feature_diffs_df.withColumn("match_won", explode(lit([1, 0])))
        .groupBy(
            greatest(lit(-4), least(lit(4), court_hours_diff))
            .cast("int")
            .alias("extra_hours"),
            when(rest_days_diff > 0, "more")
            .when(rest_days_diff < 0, "less")
            .otherwise("same")
            .alias("rest"),
        )
        .agg(count("*").alias("appearances"), F.sum("match_won").alias("wins"))
        .withColumn("win_rate", col("wins") / col("appearances"))
    )


def player_weather_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's win rate in heat and in wind with their other outdoor matches that have weather data."""
    outdoor_df = clean(load_enriched_log(spark, data_dir)).filter(col("indoor") == "O")
    known_weather_df = _explode_weather_conditions(outdoor_df).filter(
        col("holds").isNotNull()
    )
    condition_met = col("holds")
    is_win = col("match_won") == 1
    return (
        to_timeline(known_weather_df, ["condition", "holds"])
        .filter(col("player").isNotNull())
        .groupBy("player", "condition")
        .agg(
            count_if(condition_met).alias("matches_in"),
            count_if(condition_met & is_win).alias("wins_in"),
            count_if(~condition_met).alias("matches_out"),
            count_if(~condition_met & is_win).alias("wins_out"),
        )
        .withColumn("win_rate_in", try_divide("wins_in", "matches_in"))
        .withColumn("win_rate_out", try_divide("wins_out", "matches_out"))
    )


def home_advantage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's home and away win rates over matches with a known host country."""
    is_home = col("is_home_ground") == 1
    is_win = col("match_won") == 1
    return (
        home_ground(spark, data_dir)
        .dropna(subset=["player_ioc", "tourney_ioc"])
        .groupBy("player_ioc")
        .agg(
            count_if(is_home).alias("home_matches"),
            count_if(is_home & is_win).alias("home_wins"),
            count_if(~is_home).alias("away_matches"),
            count_if(~is_home & is_win).alias("away_wins"),
        )
        .withColumn("home_win_rate", try_divide("home_wins", "home_matches"))
        .withColumn("away_win_rate", try_divide("away_wins", "away_matches"))
    )


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workload, wins, titles, injuries, best rank and closing rank per player and season."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline_df = to_timeline(clean(parse_matches(log_df))).filter(
        col("player").isNotNull()
    )
    sort_key_if_ranked = when(col("rank").isNotNull(), struct(*HISTORY_ORDER))
    return timeline_df.groupBy("player", "match_year").agg(
        count("*").alias("matches"),
        F.sum("match_won").alias("wins"),
        count_if(col("round_num") == CHAMPION_ROUND).alias("titles"),
        F.sum("injury_loss").alias("injury_losses"),
        count_distinct("tourney_id").alias("tournaments"),
        F.sum("minutes").alias("minutes_played"),
        F.min("rank").alias("best_rank"),
        max_by("rank", sort_key_if_ranked).alias("closing_rank"),
    )


def rivalry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current head-to-head record of every pair of players who met more than once."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    winner = col("winner_name")
    loser = col("loser_name")
    return (
        clean(parse_matches(log_df))
        .filter(winner != loser)
        .groupBy(
            least(winner, loser).alias("player_a"),
            greatest(winner, loser).alias("player_b"),
        )
        .agg(
            count("*").alias("meetings"),
            count_if(winner < loser).alias("wins_a"),
            count_if(winner > loser).alias("wins_b"),
            F.min("estimated_match_date").alias("first_meeting"),
            F.max("estimated_match_date").alias("last_meeting"),
            max_by(winner, struct(*MATCH_ORDER)).alias("last_winner"),
        )
        .filter(col("meetings") > 1)
    )


def longest_surface_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest win streak per player and surface, breaking ties by the earliest streak.

    This is a gaps-and-islands grouping: a streak's wins and the loss that ends it all have the same number of prior
    losses, which serves as the streak id.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline_df = to_timeline(clean(parse_matches(log_df))).dropna(
        subset=["player", "surface"]
    )
    is_win = col("match_won") == 1

    def add_streak_id(df: DataFrame) -> DataFrame:
        return with_prior_aggregates(
            df, same=["surface"], total={"run": 1 - col("match_won")}
        )

    win_date = when(is_win, col("estimated_match_date"))
    streaks_df = (
        with_history_features(
            timeline_df.select(*HISTORY_KEY, "surface", "estimated_match_date"),
            [add_streak_id],
        )
        .groupBy("player", "surface", "run")
        .agg(
            count_if(is_win).alias("streak"),
            F.min(win_date).alias("start_date"),
            F.max(win_date).alias("end_date"),
            bool_and(is_win).alias("still_running"),
        )
        .filter(col("streak") > 0)
    )
    longest_streak = max_by(
        struct("streak", "start_date", "end_date", "still_running"),
        struct("streak", -col("run")),
    )
    return (
        streaks_df.groupBy("player", "surface")
        .agg(longest_streak.alias("longest"))
        .select("player", "surface", "longest.*")
    )


def player_surface_adaptability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening-match win rates per player and surface, with and without a change of surface.

    Only a player's first match in each tournament counts. It is compared with their previous match, regardless of
    the time between them. Matches with a null tournament or surface are excluded.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline_df = to_timeline(clean(parse_matches(log_df))).dropna(
        subset=["player", "surface", "tourney_id"]
    )

    def add_surface_change_features(df: DataFrame) -> DataFrame:
        df = with_prior_aggregates(
            df, same=["tourney_id"], total={"tournament_matches": lit(1)}
        )
        return with_prior_aggregates(df, latest={"previous_surface": col("surface")})

    surface_changed = col("surface") != col("previous_surface")
    is_win = col("match_won") == 1
    return (
        with_history_features(
            timeline_df.select(*HISTORY_KEY, "surface", "tourney_id"),
            [add_surface_change_features],
        )
        .filter((col("tournament_matches") == 0) & col("previous_surface").isNotNull())
        .groupBy("player", "surface")
        .agg(
            count_if(surface_changed).alias("switched_matches"),
            count_if(surface_changed & is_win).alias("switched_wins"),
            count_if(~surface_changed).alias("stayed_matches"),
            count_if(~surface_changed & is_win).alias("stayed_wins"),
        )
        .withColumn(
            "switched_win_rate", try_divide("switched_wins", "switched_matches")
        )
        .withColumn("stayed_win_rate", try_divide("stayed_wins", "stayed_matches"))
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players and matchups per season and surface.

    Only theta sketches are shuffled. Each keeps the 2^14 smallest hashes, so it is exact up to that cardinality, has
    a standard error under 1% above it, and is unaffected by row order or duplicates.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline_df = to_timeline(clean(parse_matches(log_df))).filter(
        col("player").isNotNull()
    )
    matchup_hash = when(col("opponent").isNotNull(), xxhash64("player", "opponent"))
    return timeline_df.groupBy("match_year", "surface").agg(
        count("*").alias("appearances"),
        theta_sketch_estimate(theta_sketch_agg(xxhash64("player"), 14)).alias(
            "players"
        ),
        theta_sketch_estimate(theta_sketch_agg(matchup_hash, 14)).alias("matchups"),
    )


def approx_frequent_names(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters (placeholder players, dominant tournaments): names in at least ``1 / one_in`` of log rows.

    Approximate counts would suffice, but exact counts cost no more here: names have low cardinality, so each task
    shuffles only a few partial counts.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    return (
        log_df.unpivot(
            [], ["winner_name", "loser_name", "tourney_name"], "column_name", "name"
        )
        .filter(col("name").isNotNull())
        .groupBy("column_name", "name")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(log_df.count()).cast("long"))
        .filter(col("estimated_rows") * one_in >= col("total_rows"))
    )
