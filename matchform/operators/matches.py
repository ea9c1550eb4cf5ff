"""Estimate match dates, clean typed match records and reshape them to one row per player and match."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    month,
    percentile,
    replace,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from matchform.operators.ordering import with_global_row_index
from matchform.operators.skew import salted_join
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import new_scratch_dir

# Tournament rounds in playing order. round_num is the 1-based index into this list.
ROUNDS = ["Q1", "Q2", "Q3", "R128", "R64", "R32", "R16", "QF", "SF", "F"]
FIRST_MAIN_DRAW_ROUND = 4
FINAL_ROUND = 10
CHAMPION_ROUND = 11

# Sentinel rank for unranked players.
UNRANKED = 2000

# Seasons in which the log records the actual match date instead of the tournament start date.
EXACT_DATE_YEARS = (2026,)

# Sort keys for matches (best-effort chronological order) and for the rows of a player's history.
MATCH_ORDER = ["estimated_match_date", "round_num", "match_id"]
HISTORY_ORDER = ["day_number", "round_order", "match_id", "match_won"]

CLEAN_COLUMNS = [
    "match_id",
    "estimated_match_date",
    "match_year",
    "tourney_id",
    "tourney_name",
    "surface",
    "indoor",
    "round_num",
    "minutes",
    *[
        f"{side}_{name}"
        for name in ["name", "rank", "age", "hand", "ioc"]
        for side in ["winner", "loser"]
    ],
    "retirement_or_wo",
    "winner_sets_dropped",
    "loser_sets_dropped",
]


def with_estimated_date(
    matches: DataFrame, exact_date_years: Sequence[int] = EXACT_DATE_YEARS
) -> DataFrame:
    """Add ``estimated_match_date`` to typed matches, most of which only have a tournament start date.

    Qualifying is assigned to the weekend before the start. Main-draw matches are spread evenly, by match number,
    over 14 days for 128 players, 12 days for 96 and a week otherwise. A null draw size maps to that week's last day.
    """
    start_date = col("clean_tourney_date")
    round_name = col("round")
    draw_size = col("draw_size")
    match_num = col("match_num")
    duration_days = when(draw_size == 128, 14).when(draw_size == 96, 12).otherwise(7)
    offset_days = (
        when(year(start_date).isin(list(exact_date_years)), 0)
        .when(round_name == "Q1", -2)
        .when(round_name == "Q2", -1)
        .when((round_name == "Q3") | (draw_size <= 1) | match_num.isNull(), 0)
        .when(draw_size.isNull(), 6)
        .otherwise(
            least(floor(match_num / (draw_size - 1) * duration_days), duration_days - 1)
        )
    )

    # Return null if an invalid match number pushes the date outside the supported range.
    epoch = date(1970, 1, 1)
    day_number = unix_date(start_date) + offset_days
    is_valid_date = day_number.between((date.min - epoch).days, (date.max - epoch).days)
    return matches.withColumn(
        "estimated_match_date",
        when(is_valid_date, date_from_unix_date(day_number.cast("int"))),
    )


def with_score_breakdown(matches: DataFrame) -> DataFrame:
    """Parse the score string into retirement and walkover flags, sets played and sets dropped by each side.

    Every hyphen counts as a set, finished or not. The loser drops the number of sets needed to win the match, even
    after retiring. Neither side drops a set in a walkover.
    """
    score = coalesce("score", lit(""))
    is_walkover = score.contains("W/O")
    sets_played = length(score) - length(replace(score, lit("-")))
    sets_to_win = ((coalesce("best_of", lit(3)) + 1.0) / 2).cast("int")
    return matches.withColumns(
        {
            "is_walkover": is_walkover,
            "retirement_or_wo": score.contains("RET") | is_walkover,
            "total_sets_played": sets_played,
            "winner_sets_dropped": when(is_walkover, 0).otherwise(
                greatest(sets_played - sets_to_win, lit(0))
            ),
            "loser_sets_dropped": when(is_walkover, 0).otherwise(sets_to_win),
        }
    )


def clean(matches: DataFrame) -> DataFrame:
    """Drop Davis Cup and undated rows from typed or enriched matches, fill null ranks and minutes, and number rounds.

    A round not listed in ``ROUNDS``, such as a round robin, gets ``round_num`` 1: it counts toward player history
    but not as part of the main draw.
    """
    if "estimated_match_date" not in matches.columns:
        matches = with_estimated_date(matches)
    is_davis_cup = coalesce(col("tourney_name").rlike("(?i)davis cup"), lit(False))
    round_num = greatest(array_position(lit(ROUNDS), col("round")).cast("int"), lit(1))

    # Exploding a one-element array is a no-op that blocks predicate pushdown. Pushed below the parsing step, the
    # date filter would re-parse the raw text for every reference to a numeric column in the date estimate.
    dated_df = (
        matches.filter(~is_davis_cup)
        .withColumn("estimated_match_date", explode(array("estimated_match_date")))
        .filter(col("estimated_match_date").isNotNull())
    )
    return (
        with_score_breakdown(dated_df)
        .fillna({"winner_rank": UNRANKED, "loser_rank": UNRANKED, "minutes": 0})
        .withColumns(
            {"match_year": year("estimated_match_date"), "round_num": round_num}
        )
    )


def to_timeline(cleaned_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Explode each cleaned match into a winner row and a loser row in one pass, retaining ``extra_columns``.

    The winner of a final gets ``CHAMPION_ROUND`` as ``round_num``. Histories are sorted by ``day_number`` and
    ``round_order`` instead, so that their order never depends on the match outcome.
    """
    is_win = col("match_won") == 1
    player_cols, opponent_cols = {}, {}
    for name in ["name", "rank", "age", "hand", "ioc", "sets_dropped"]:
        winner = col(f"winner_{name}")
        loser = col(f"loser_{name}")
        player_cols[name], opponent_cols[name] = when(is_win, winner).otherwise(
            loser
        ), when(is_win, loser).otherwise(winner)

    return cleaned_df.withColumn("match_won", explode(lit([1, 0]))).select(
        "match_id",
        "match_won",
        player_cols["name"].alias("player"),
        opponent_cols["name"].alias("opponent"),
        "estimated_match_date",
        "match_year",
        "tourney_id",
        "surface",
        when(is_win & (col("round_num") == FINAL_ROUND), CHAMPION_ROUND)
        .otherwise(col("round_num"))
        .alias("round_num"),
        "minutes",
        when(player_cols["rank"] != UNRANKED, player_cols["rank"]).alias("rank"),
        opponent_cols["rank"].alias("opponent_rank"),
        player_cols["age"].alias("age"),
        opponent_cols["age"].alias("opponent_age"),
        opponent_cols["hand"].alias("opponent_hand"),
        player_cols["ioc"].alias("player_ioc"),
        player_cols["sets_dropped"].alias("sets_dropped_this_match"),
        (~is_win & col("retirement_or_wo")).cast("int").alias("injury_loss"),
        when(is_win, col("loser_rank")).alias("beaten_opponent_rank"),
        unix_date("estimated_match_date").alias("day_number"),
        col("round_num").alias("round_order"),
        *extra_columns,
    )


def estimated_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each match's date from the tournament start date, round, draw size and match number."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    return with_estimated_date(parse_matches(log_df)).select(
        "match_id",
        "clean_tourney_date",
        "estimated_match_date",
        year("estimated_match_date").alias("match_year"),
        month("estimated_match_date").alias("match_month"),
    )


def date_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the estimated match date in days, per draw size and round.

    The estimate is evaluated on seasons with actual match dates. A tournament's start date is that of its first
    main-draw match, so tournaments without a main draw are excluded. Estimates before the actual date are ``too_early``.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    actual_dates_df = (
        clean(parse_matches(log_df))
        .filter(year("clean_tourney_date").isin(list(EXACT_DATE_YEARS)))
        .groupBy(
            "tourney_id",
            "draw_size",
            "round",
            "round_num",
            "match_num",
            col("clean_tourney_date").alias("day"),
        )
        .agg(count("*").alias("copies"))
    )
    main_draw_df = actual_dates_df.filter(col("round_num") >= FIRST_MAIN_DRAW_ROUND)
    start_dates_df = main_draw_df.groupBy("tourney_id").agg(
        F.min("day").alias("clean_tourney_date")
    )
    joined_df = salted_join(
        actual_dates_df,
        start_dates_df,
        ["tourney_id"],
        spread_by=["round", "match_num", "day"],
    )

    error_days = datediff("estimated_match_date", "day")
    match_count = col("copies")
    outcomes = {
        "too_early": error_days < 0,
        "on_day": error_days == 0,
        "too_late": error_days > 0,
    }
    return (
        with_estimated_date(joined_df, exact_date_years=())
        .filter(error_days.isNotNull())
        .groupBy("draw_size", "round_num")
        .agg(
            F.sum(match_count).alias("matches"),
            *[
                F.sum(when(outcome, match_count).otherwise(0)).alias(name)
                for name, outcome in outcomes.items()
            ],
            (F.sum(match_count * F.abs(error_days)) / F.sum(match_count)).alias(
                "mean_absolute_error"
            ),
            F.max(F.abs(error_days)).alias("max_absolute_error"),
        )
    )


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's retirement and walkover flags and set counts, parsed from the score string."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    return with_score_breakdown(parse_matches(log_df)).select(
        "match_id",
        "is_walkover",
        "retirement_or_wo",
        "total_sets_played",
        "winner_sets_dropped",
        "loser_sets_dropped",
    )


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated matches, excluding Davis Cup, with null ranks and minutes filled and rounds numbered."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    return clean(parse_matches(log_df)).select(*CLEAN_COLUMNS)


def chronological_match_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned match a 0-based global index, ordered by date, round and match id."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    indexed_df = with_global_row_index(
        clean(parse_matches(log_df)).select(*MATCH_ORDER), MATCH_ORDER
    )
    return indexed_df.select(
        "match_id",
        "estimated_match_date",
        "round_num",
        col("position").alias("match_row_id"),
    )


def first_match_per_player_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first match and rank per player and day. Rows with a null name are grouped as one player."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline_df = to_timeline(clean(parse_matches(log_df)))
    first_row = F.min(
        struct("round_order", "match_id", "match_won", "opponent", "round_num", "rank")
    )
    return (
        timeline_df.groupBy("player", "estimated_match_date")
        .agg(first_row.alias("first"), count("*").alias("rows_that_day"))
        .select("player", "estimated_match_date", "first.*", "rows_that_day")
        .drop("round_order")
    )


def latest_ten_matches(
    spark: SparkSession, data_dir: str, matches: int = 10
) -> DataFrame:
    """Return each player's most recent matches; ``recency`` is 1 for the latest.

    Spark applies the row-number limit before the shuffle, so no single task receives a long history in full.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline_df = to_timeline(clean(parse_matches(log_df))).filter(
        col("player").isNotNull()
    )
    recency_window = Window.partitionBy("player").orderBy(
        *[desc(name) for name in HISTORY_ORDER]
    )
    latest_df = timeline_df.withColumn(
        "recency", row_number().over(recency_window)
    ).filter(col("recency") <= matches)
    return latest_df.select(
        "player",
        "recency",
        "match_id",
        "match_won",
        "estimated_match_date",
        "opponent",
        "surface",
        "round_num",
        "rank",
        "opponent_rank",
    )


def round_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournament rounds whose estimated dates start before an earlier round has ended.

    The estimate assumes that match numbers increase with the round. Where they do not, a later match sorts first in
    a player's history and leaks the result of the earlier one. ``early_matches`` counts the round's matches that
    are dated before the last day of the earlier rounds.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    daily_counts_df = (
        clean(parse_matches(log_df))
        .filter(col("round").isin(ROUNDS) & col("tourney_id").isNotNull())
        .groupBy("tourney_id", "round_num", "estimated_match_date")
        .count()
    )
    prior_rounds_window = (
        Window.partitionBy("tourney_id")
        .orderBy("round_num")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_early = col("estimated_match_date") < col("earlier_rounds_end")
    return (
        daily_counts_df.withColumn(
            "earlier_rounds_end",
            F.max("estimated_match_date").over(prior_rounds_window),
        )
        .groupBy("tourney_id", "round_num", "earlier_rounds_end")
        .agg(
            F.min("estimated_match_date").alias("round_start"),
            F.sum("count").alias("matches"),
            F.sum(when(is_early, col("count"))).alias("early_matches"),
        )
        .filter(col("early_matches") > 0)
    )


def implausible_minutes_audit(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find matches longer than ``factor`` times the median duration of matches with the same number of sets.

    These outliers are data entry errors that inflate the player's court time for the rest of the tournament.
    Duration has low cardinality, so exact medians are computed from frequency counts instead of sorting the matches.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    durations_df = with_score_breakdown(parse_matches(log_df)).filter(
        (col("minutes") > 0) & (col("total_sets_played") > 0)
    )
    medians_df = (
        durations_df.groupBy("total_sets_played", "minutes")
        .count()
        .groupBy("total_sets_played")
        .agg(percentile("minutes", 0.5, col("count")).alias("median_minutes"))
    )
    # Materialize the medians so that Spark knows their size and broadcasts them instead of shuffling the matches.
    medians_path = new_scratch_dir(spark, "median-minutes")
    medians_df.write.parquet(medians_path)
    return (
        durations_df.join(spark.read.parquet(medians_path), "total_sets_played")
        .filter(col("minutes") > factor * col("median_minutes"))
        .select(
            "match_id",
            "tourney_id",
            "score",
            "total_sets_played",
            "minutes",
            "median_minutes",
        )
    )
