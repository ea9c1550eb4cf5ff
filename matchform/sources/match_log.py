"""The raw match log: one row per ingested match record, with numeric values stored as strings.

This module casts the log to typed columns and audits its data quality: unparseable values, duplicate matches
and inconsistent spellings of player names.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collate,
    count,
    desc,
    explode,
    first,
    sort_array,
    trim,
    try_to_date,
    when,
)

from matchform.functions.columns import finite_or_null, parse_number
from matchform.sources.storage import require_columns

MATCH_COLUMNS = [
    "tourney_id",
    "tourney_name",
    "tourney_date",
    "surface",
    "indoor",
    "draw_size",
    "match_num",
    "round",
    "best_of",
    "score",
    "minutes",
    "winner_name",
    "loser_name",
    "winner_rank",
    "loser_rank",
    "winner_age",
    "loser_age",
    "winner_hand",
    "loser_hand",
    "winner_ioc",
    "loser_ioc",
]
INTEGER_COLUMNS = [
    "tourney_date",
    "draw_size",
    "match_num",
    "best_of",
    "minutes",
    "winner_rank",
    "loser_rank",
]
AGE_COLUMNS = ["winner_age", "loser_age"]

# Natural key of a match. "players" holds the two names in sorted order, because
# a correction may swap the winner and loser.
MATCH_KEY_COLUMNS = ["tourney_id", "match_num", "round", "players"]


def parse_matches(records_df: DataFrame) -> DataFrame:
    """Cast the numeric columns of match records and add ``clean_tourney_date``. Other columns are unchanged.

    Invalid values never raise. Integer columns are truncated toward zero, and values that are not a valid 32-bit
    integer, finite age or ``YYYYMMDD`` date become null.
    """
    require_columns(records_df, MATCH_COLUMNS, "the match records")
    dtypes = dict(records_df.dtypes)
    numeric_columns = {
        name: (
            parse_number(col(name))
            if dtypes[name] == "string"
            else col(name).cast("double")
        )
        for name in INTEGER_COLUMNS + AGE_COLUMNS
    }
    typed_df = records_df.withColumns(
        {name: numeric_columns[name].try_cast("int") for name in INTEGER_COLUMNS}
        | {name: finite_or_null(numeric_columns[name]) for name in AGE_COLUMNS}
    )
    start_date = col("tourney_date")
    has_eight_digits = start_date.between(10_000_000, 99_999_999)
    return typed_df.withColumn(
        "clean_tourney_date",
        when(has_eight_digits, try_to_date(start_date.cast("string"), "yyyyMMdd")),
    )


def typed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match log with typed columns. Invalid numbers and dates become null, and duplicates are kept."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    require_columns(log_df, ["match_id", *MATCH_COLUMNS], "the match log")
    return parse_matches(log_df).select(
        "match_id", *MATCH_COLUMNS, "clean_tourney_date"
    )


def bad_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that parse to null, with the occurrence count and first match ID of each."""
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    parsed_df = parse_matches(
        log_df.withColumns({f"raw_{name}": col(name) for name in INTEGER_COLUMNS})
    )

    # Check tourney_date against the parsed date, because a valid integer can still be an invalid date.
    parsed_names = {name: name for name in INTEGER_COLUMNS} | {
        "tourney_date": "clean_tourney_date"
    }
    invalid_values = [
        when(col(parsed_name).isNull(), col(f"raw_{name}")).alias(name)
        for name, parsed_name in parsed_names.items()
    ]
    return (
        parsed_df.select("match_id", *invalid_values)
        .unpivot("match_id", INTEGER_COLUMNS, "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("occurrences"), F.min("match_id").alias("first_match_id"))
    )


def duplicate_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate matches, which every history feature would double-count.

    ``versions`` is 1 for exact duplicates and higher when a duplicate contains a correction.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    versions_df = (
        parse_matches(log_df)
        .groupBy(*MATCH_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("match_id").alias("first_id"),
            F.max("match_id").alias("last_id"),
        )
        .withColumn("players", sort_array(array("winner_name", "loser_name")))
    )
    first_player_won = col("winner_name").eqNullSafe(col("players")[0])
    matches_df = versions_df.groupBy(*MATCH_KEY_COLUMNS).agg(
        F.min("first_id").alias("first_match_id"),
        F.max("last_id").alias("last_match_id"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        (bool_or(first_player_won) & bool_or(~first_player_won)).alias(
            "winner_disputed"
        ),
    )
    return matches_df.filter(col("copies") > 1).select(
        "first_match_id",
        "last_match_id",
        "tourney_id",
        "match_num",
        "round",
        "copies",
        "versions",
        "winner_disputed",
    )


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spellings that differ from a player's canonical name only in case, padding or Unicode form.

    Players are identified by name alone, so each variant gets a separate match history. ``usual_name`` is the most
    frequent spelling, with ties broken by code point order.
    """
    log_df = spark.read.parquet(f"{data_dir}/match_log.parquet")
    name_counts_df = (
        log_df.select(explode(array("winner_name", "loser_name")).alias("variant"))
        .filter(col("variant").isNotNull())
        .groupBy("variant")
        .agg(count("*").alias("appearances"))
    )
    player_window = Window.partitionBy(collate(trim("variant"), "UNICODE_CI"))
    frequency_window = player_window.orderBy(desc("appearances"), "variant")
    return name_counts_df.withColumns(
        {
            "usual_name": first("variant").over(frequency_window),
            "usual_appearances": first("appearances").over(frequency_window),
        }
    ).filter(col("variant") != col("usual_name"))
