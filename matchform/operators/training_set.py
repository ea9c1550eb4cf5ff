"""Build labelled training rows from player features: winner/loser pairing, side assignment and a chronological split.

Also contains the audits for each step. Only main-draw matches are paired, but the filter is applied after the
features are built, so qualifying matches still count towards player history.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from matchform.functions.columns import finite_or_null, parse_number
from matchform.operators.features import (
    RESULT_FEATURES,
    RESULT_FEATURE_STEPS,
    ROW_KEY,
    STORED_FEATURE_COLUMNS,
    STORED_FEATURE_SCHEMA,
    build_feature_table,
    player_features,
    load_matches_with_venues,
)
from matchform.operators.history import with_history_features
from matchform.operators.matches import (
    FINAL_ROUND,
    FIRST_MAIN_DRAW_ROUND,
    MATCH_ORDER,
    UNRANKED,
    clean,
    to_timeline,
)
from matchform.operators.ordering import with_global_row_index
from matchform.operators.weather import load_enriched_log
from matchform.sources.csv_files import read_csv_columns
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import (
    checkpointed,
    scratch_scoped,
    shuffle_cleanup_scope,
    new_output_dir,
    new_scratch_dir,
    scratch_scope,
    materialize_with_scratch_cleanup,
)
from matchform.sources.storage import (
    CSV_READ_OPTIONS,
    SCRATCH_CSV_OPTIONS,
    require_columns,
)

logger = logging.getLogger(__name__)

# Features the model compares between the two players.
MODEL_FEATURES = [
    "rank",
    "age",
    "avg_career_rank",
    "career_high_rank",
    "days_since_career_high",
    "days_since_last_match",
    "main_draw_wins_last_tournament",
    "time_on_court_last_match",
    "time_on_court_this_tournament",
    "sets_dropped_this_tournament",
    "best_win_this_tournament",
    "best_win_last_30_days",
    "days_since_last_injury",
    "matches_on_surface_this_season",
    "surface_win_pct",
    "surface_win_streak",
    "win_pct_against_opponent_hand",
    "h2h_wins",
    "h2h_total_matches",
    "h2h_win_pct",
    "is_home_ground",
    "extreme_heat_win_pct",
    "hot_weather_win_pct",
    "windy_weather_win_pct",
]
MODEL_INPUTS = [f"{name}_diff" for name in MODEL_FEATURES]
PAIR_COLUMNS = [
    "match_id",
    "estimated_match_date",
    "round_num",
    "winner_rank",
    "loser_rank",
    "retirement_or_wo",
]

# Defaults for nulls, applied before computing differences. Unranked players must rank worse than all ranked ones.
FILL_VALUES = {"rank": UNRANKED, "age": 0.0}

# Columns required to pair rows that have no match id.
NAME_PAIRING_COLUMNS = [
    "estimated_match_date",
    "tourney_id",
    "round_num",
    "player",
    "opponent",
    "match_won",
]

TRAIN_PERCENT = 80
SEED = 42


def compute_feature_diffs(
    features: DataFrame, names: Sequence[str] = tuple(MODEL_FEATURES)
) -> DataFrame:
    """Return one row per main-draw match, with each feature's winner-minus-loser difference as ``NAME_edge``.

    Summing signed values per match needs one pass and one shuffle; a self-join would compute the features twice.
    """
    required_columns = [
        *ROW_KEY,
        "estimated_match_date",
        "round_num",
        "rank",
        "injury_loss",
        *names,
    ]
    require_columns(features, required_columns, "the player features")
    won = col("match_won") == 1
    player_rows = (
        features.filter(col("round_num") >= FIRST_MAIN_DRAW_ROUND)
        .fillna(FILL_VALUES)
        .withColumn("sign", when(won, 1.0).otherwise(-1.0))
    )
    return player_rows.groupBy("match_id").agg(
        F.min("estimated_match_date").alias("estimated_match_date"),
        F.min("round_num").alias("round_num"),
        F.max(when(won, col("rank"))).alias("winner_rank"),
        F.max(when(~won, col("rank"))).alias("loser_rank"),
        (F.max("injury_loss") == 1).alias("retirement_or_wo"),
        *[F.sum(col("sign") * col(name)).alias(f"{name}_edge") for name in names],
    )


def pair_by_name(player_rows: DataFrame, payload_columns: Sequence[str]) -> DataFrame:
    """Join main-draw winner rows to loser rows on date, tournament, round, winner name and loser name.

    Returns the five join keys, plus each row's ``payload_columns`` in the structs ``won`` and ``lost``. The join is
    null-safe. A match that occurs k times produces k * k pairs. Skewed keys are salted across a two-dimensional grid
    of tasks: each winner row is replicated across one grid row and each loser row across one grid column.
    """
    spark = player_rows.sparkSession
    won = col("match_won") == 1
    join_key = struct(
        "estimated_match_date",
        "tourney_id",
        "round_num",
        when(won, col("player")).otherwise(col("opponent")).alias("winner"),
        when(won, col("opponent")).otherwise(col("player")).alias("loser"),
    )
    # Materialize so the generated ids that distinguish duplicate rows are stable across task retries.
    path = new_scratch_dir(spark, "named-sides")
    player_rows.filter(col("round_num") >= FIRST_MAIN_DRAW_ROUND).select(
        join_key.alias("match"),
        "match_won",
        monotonically_increasing_id().alias("row"),
        struct(*payload_columns).alias("side"),
    ).write.parquet(path)
    player_rows = spark.read.parquet(path)

    # A cell produces about 1/8 of an average partition's pairs, so fewer than eight keys per partition are salted.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pair_counts = player_rows.groupBy("match").agg(
        (count_if(won).cast("double") * count_if(~won)).alias("pairs")
    )
    num_cells = try_divide(
        col("pairs") * 8 * num_partitions, pair_counts.agg(F.sum("pairs")).scalar()
    )
    grids = checkpointed(
        pair_counts.select("match", ceil(sqrt(num_cells)).alias("grid")).filter(
            col("grid") > 1
        )
    )
    grid_size = coalesce("grid", lit(1))
    salted = (
        player_rows.join(broadcast(grids), "match", "left")
        .withColumn("own", pmod(xxhash64("row"), grid_size))
        .withColumn("other", explode(sequence(lit(0), grid_size - 1)))
    )
    salt, replica_index = col("own"), col("other")
    cell = (
        when(won, salt * grid_size + replica_index)
        .otherwise(replica_index * grid_size + salt)
        .alias("cell")
    )
    winners = salted.filter(won).select("match", cell, col("side").alias("won"))
    losers = salted.filter(col("match_won") == 0).select(
        "match", cell, col("side").alias("lost")
    )

    # An explicit partition count stops AQE from coalescing cells, whose input is small relative to their join output.
    winners, losers = (
        df.repartition(num_partitions, "match", "cell").hint("merge")
        for df in [winners, losers]
    )
    return winners.join(losers, ["match", "cell"]).select("match.*", "won", "lost")


def pair_feature_table(features: DataFrame) -> DataFrame:
    """Pair rows without match ids using ``pair_by_name`` and compute all 24 winner-minus-loser feature differences.

    Columns may be typed or strings, in any order. Empty strings become null, and missing or non-numeric features
    default to 0, including rank.
    """
    require_columns(
        features, [*NAME_PAIRING_COLUMNS, *MODEL_FEATURES], "the feature table"
    )
    numeric_columns = {
        name: finite_or_null(
            parse_number(col(name))
            if data_type == "string"
            else col(name).cast("double")
        )
        for name, data_type in features.dtypes
        if name in ["round_num", "match_won", *MODEL_FEATURES]
    }
    player_rows = features.select(
        col("estimated_match_date").try_cast("date"),
        *[
            nullif(col(name).cast("string"), lit("")).alias(name)
            for name in ["tourney_id", "player", "opponent"]
        ],
        *[
            numeric_columns[name].try_cast("int").alias(name)
            for name in ["round_num", "match_won"]
        ],
        *[
            coalesce(numeric_columns[name], lit(0.0)).alias(name)
            for name in MODEL_FEATURES
        ],
    )
    feature_diffs = {
        f"{name}_edge": col(f"won.{name}") - col(f"lost.{name}")
        for name in MODEL_FEATURES
    }
    return (
        pair_by_name(player_rows, MODEL_FEATURES)
        .withColumns(feature_diffs)
        .drop("won", "lost")
    )


def with_train_test_split(
    matches: DataFrame, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``split``: "train" for exactly the oldest ``train_percent`` of the matches, rounded down, else "test".

    The split boundary can fall within a day. The result is checkpointed and keeps each match's ``position``.
    """
    is_train = (col("position") + 1) * 100 <= col("row_count") * train_percent
    indexed = with_global_row_index(matches, MATCH_ORDER)
    return indexed.withColumn("split", when(is_train, "train").otherwise("test")).drop(
        "row_count"
    )


def hash_side_assignment(seed: int = SEED) -> Column:
    """Return 1 (winner is player 1) or 0 (winner is player 2) for each match, with equal probability.

    Hashing the match id is deterministic; ``rand(seed)`` would change with the partitioning and after executor loss.
    """
    return (xxhash64(lit(seed), col("match_id")) >= 0).cast("int")


def to_training_set(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Pair player features, split the matches chronologically, and assign each winner to player 1 or 2 by hash."""
    pairs = with_train_test_split(compute_feature_diffs(features)).withColumn(
        "p1_won", hash_side_assignment(seed)
    )
    p1_won = col("p1_won") == 1
    winner_rank = col("winner_rank")
    loser_rank = col("loser_rank")
    p1_is_underdog = when(p1_won, winner_rank > loser_rank).otherwise(
        loser_rank > winner_rank
    )
    feature_diffs = [
        when(p1_won, col(f"{name}_edge"))
        .otherwise(0.0 - col(f"{name}_edge"))
        .alias(f"{name}_diff")
        for name in MODEL_FEATURES
    ]
    return pairs.select(
        *PAIR_COLUMNS,
        "split",
        "p1_won",
        p1_is_underdog.cast("int").alias("p1_is_underdog"),
        *feature_diffs,
        "position",
    )


def count_labels(labelled: DataFrame) -> DataFrame:
    """Return the count and share of matches for each label, as two rows per split."""
    split_counts = labelled.groupBy("split").agg(
        count("*").alias("split_pairs"), F.sum("p1_won").alias("ones")
    )
    per_label = posexplode(array(col("split_pairs") - col("ones"), "ones")).alias(
        "p1_won", "pairs"
    )
    return split_counts.select("split", per_label, "split_pairs").withColumn(
        "share", col("pairs") / col("split_pairs")
    )


def write_label_balance(training_set: DataFrame, output_dir: str) -> None:
    """Write the size and label distribution of each split to ``label_balance``, and log them."""
    count_labels(training_set).write.mode("overwrite").parquet(
        f"{output_dir}/label_balance"
    )
    label_counts = training_set.sparkSession.read.parquet(f"{output_dir}/label_balance")
    positive_counts = label_counts.filter(col("p1_won") == 1).collect()
    logger.info("Paired %d matches", sum(row.split_pairs for row in positive_counts))
    for row in positive_counts:
        logger.info(
            "%s: %d matches, %.1f%% won by player 1",
            row.split,
            row.split_pairs,
            100 * row.share,
        )


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per main-draw match, with winner-minus-loser differences for all 24 model features."""
    return compute_feature_diffs(player_features(spark, data_dir))


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature CSV in parallel, regardless of file size. Records that do not match the header raise an error."""
    records = read_csv_columns(spark, path, list(STORED_FEATURE_COLUMNS))
    error_message = format_string(
        "Record %d of %s does not fit its header", "record_number", "source"
    )
    validated = records.filter(
        assert_true(col("rejected_record").isNull(), error_message).isNull()
    )
    return validated.select(
        *[
            col(name).cast(data_type)
            for name, data_type in STORED_FEATURE_COLUMNS.items()
        ]
    )


def _materialize_feature_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the full log's feature table to compressed CSV and read it back, cleaning up other intermediate files."""
    path = new_scratch_dir(spark, "player-features")
    hosts = spark.read.parquet(f"{source_dir}/host_countries.parquet")
    with scratch_scope(spark), shuffle_cleanup_scope(spark):
        features = build_feature_table(
            load_enriched_log(spark, source_dir, hosts), in_playing_order=False
        )
        features.write.options(**SCRATCH_CSV_OPTIONS).csv(path)
    # Each file is small enough to be read by a single task.
    return (
        spark.read.schema(STORED_FEATURE_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    )


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    feature_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build one labelled row per main-draw match, with unbiased side assignment and a chronological split.

    ``feature_csv`` must have the columns written by ``build_player_features``; files can be any size. If omitted, the
    feature table is built first. Split sizes and label counts are written to ``label_balance`` in ``output_dir``.
    """

    def build_labelled_rows() -> DataFrame:
        if feature_csv is None:
            features = _materialize_feature_csv(spark, data_dir)
        else:
            features = read_feature_csv(spark, feature_csv)
        return to_training_set(features).drop("position")

    training_set = materialize_with_scratch_cleanup(
        spark, build_labelled_rows, "labelled-matches"
    )
    write_label_balance(
        training_set, output_dir or new_output_dir(spark, "training-set")
    )
    return training_set


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the main-draw matches into exactly the oldest 80% for training and the rest for testing."""
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    main_draw = clean(parse_matches(log)).filter(
        col("round_num") >= FIRST_MAIN_DRAW_ROUND
    )
    return with_train_test_split(main_draw.select(*MATCH_ORDER)).select(
        "match_id", "estimated_match_date", "split"
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the training and test sets after side assignment."""
    return count_labels(
        chronological_split(spark, data_dir).withColumn(
            "p1_won", hash_side_assignment()
        )
    )


def mirror_pairs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join winner and loser rows on date, tournament, round and player names, for features without a match id.

    This demonstrates the drawbacks of name-based pairing; the model is trained on ``match_pairs``. Finals are dropped
    because the champion's row has a different round number; a match logged k times produces k * k pairs; and missing
    ranks default to 0, so unranked players appear top-ranked. ``pairing_fanout_audit`` predicts the output size.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    timeline = to_timeline(clean(parse_matches(log))).fillna({"rank": 0})
    return pair_by_name(timeline, ["match_id", "rank"]).select(
        col("won.match_id").alias("winner_match_id"),
        col("lost.match_id").alias("loser_match_id"),
        "estimated_match_date",
        "tourney_id",
        "round_num",
        "winner",
        "loser",
        (col("won.rank").cast("long") - col("lost.rank")).alias("rank_edge"),
    )


@scratch_scoped
def pair_feature_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair the rows of a feature CSV without match ids and compute all 24 winner-minus-loser feature differences.

    ``data_dir`` is a CSV file or a directory of files with columns in any order. Each file is read once, in parallel,
    regardless of size. Writes ``pairs``, ``pairing_report`` (input row and output pair counts) and
    ``rejected_records`` (records that do not match their header) to ``output_dir``.
    """
    output_dir = output_dir or new_output_dir(spark, "feature-pairs")
    records = read_csv_columns(
        spark, data_dir, [*NAME_PAIRING_COLUMNS, *MODEL_FEATURES]
    )
    is_valid = col("rejected_record").isNull()
    input_metrics = Observation()
    output_metrics = Observation()
    rejected = records.observe(input_metrics, count_if(is_valid).alias("rows")).filter(
        ~is_valid
    )
    rejected = rejected.select("source", "record_number", "rejected_record")
    rejected.write.mode("overwrite").parquet(f"{output_dir}/rejected_records")
    pairs = pair_feature_table(records.filter(is_valid)).observe(
        output_metrics, count("*").alias("rows")
    )
    pairs.write.mode("overwrite").parquet(f"{output_dir}/pairs")

    counts = (input_metrics.get["rows"], output_metrics.get["rows"])
    logger.info("Loaded %d rows and made %d pairs", *counts)
    report = spark.createDataFrame([counts], "rows_loaded long, pairs_made long")
    report.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/pairing_report")
    return spark.read.parquet(f"{output_dir}/pairs")


def pairing_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-season join fan-out and dropped rows when pairing without a match id.

    Loose pairing joins on date, tournament and round; named pairing also joins on player names. A group of k matches
    produces k * k pairs and finals produce none, so the sizes are derived from counts without running the join.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    main_draw = clean(parse_matches(log)).filter(
        col("round_num") >= FIRST_MAIN_DRAW_ROUND
    )
    loose_keys = ["match_year", "estimated_match_date", "tourney_id", "round_num"]
    rows_per_key = col("count")
    match_count = col("matches")
    is_final = col("round_num") == FINAL_ROUND
    loose_groups = (
        main_draw.groupBy(*loose_keys, "winner_name", "loser_name")
        .count()
        .groupBy(*loose_keys)
        .agg(
            F.sum(rows_per_key).alias("matches"),
            F.sum(rows_per_key * rows_per_key).alias("named_pairs"),
        )
    )
    return loose_groups.groupBy("match_year").agg(
        F.sum(match_count).alias("matches"),
        F.sum(when(is_final, match_count).otherwise(0)).alias("finals"),
        F.sum(when(is_final, 0).otherwise(match_count * match_count)).alias(
            "loose_pairs"
        ),
        F.sum(when(is_final, 0).otherwise(col("named_pairs"))).alias("named_pairs"),
    )


def unranked_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per season how sensitive main-draw upset labels are to the rank imputed for unranked players.

    Unranked players default to rank 2000. Imputing 0, as for other missing values, would make them the favourite in
    every match; ``relabelled`` counts the matches whose upset label would flip as a result.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    main_draw = clean(parse_matches(log)).filter(
        col("round_num") >= FIRST_MAIN_DRAW_ROUND
    )
    winner_rank = col("winner_rank")
    loser_rank = col("loser_rank")
    winner_or_zero, loser_or_zero = (
        when(rank == UNRANKED, 0).otherwise(rank) for rank in [winner_rank, loser_rank]
    )
    is_upset = winner_rank > loser_rank
    is_upset_with_zero = winner_or_zero > loser_or_zero
    return main_draw.groupBy("match_year").agg(
        count("*").alias("matches"),
        count_if((winner_rank == UNRANKED) | (loser_rank == UNRANKED)).alias(
            "with_unranked_player"
        ),
        count_if(is_upset).alias("upsets"),
        count_if(is_upset_with_zero).alias("upsets_with_rank_zero"),
        count_if(is_upset != is_upset_with_zero).alias("relabelled"),
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model feature in the training and test sets to detect constant, drifting or leaky features.

    The split is computed on pairs without features, so the differences are aggregated without being sorted or stored.
    """
    matches = load_matches_with_venues(spark, data_dir)
    sort_key = struct(*MATCH_ORDER)
    split = with_train_test_split(
        compute_feature_diffs(to_timeline(matches), names=[]).select(*MATCH_ORDER)
    )
    first_test_key = split.filter(col("split") == "test").agg(F.min(sort_key)).scalar()
    pairs = compute_feature_diffs(player_features(spark, data_dir, matches))
    pairs = pairs.withColumn(
        "split", when(sort_key < first_test_key, "train").otherwise("test")
    )
    feature_diffs = [col(f"{name}_edge").alias(name) for name in MODEL_FEATURES]
    diff, tolerance = col("edge"), 1e-12
    return (
        pairs.unpivot("split", feature_diffs, "feature", "edge")
        .groupBy("split", "feature")
        .agg(
            count("*").alias("pairs"),
            count_if(diff > tolerance).alias("winner_higher"),
            count_if(F.abs(diff) <= tolerance).alias("level"),
            count_if(diff < -tolerance).alias("winner_lower"),
            avg(F.abs(diff)).alias("mean_gap"),
            F.max(F.abs(diff)).alias("max_gap"),
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each model feature's absolute difference between players, within 0.1% rank error."""
    percentiles = [10, 25, 50, 75, 90, 99]
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = [
        percentile_approx(F.abs(f"{name}_edge"), quantiles, accuracy=1_000).alias(name)
        for name in MODEL_FEATURES
    ]
    return (
        match_pairs(spark, data_dir)
        .agg(count("*").alias("pairs"), *estimates)
        .filter(col("pairs") > 0)
        .unpivot("pairs", MODEL_FEATURES, "feature", "estimates")
        .select(
            "*",
            explode(map_from_arrays(lit(percentiles), "estimates")).alias(
                "percentile", "gap"
            ),
        )
        .select("feature", "percentile", "pairs", "gap")
    )


def feature_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[Callable[[DataFrame], DataFrame]] = tuple(RESULT_FEATURE_STEPS),
) -> DataFrame:
    """Check history features for look-ahead leakage by rebuilding them without the matches after a cutoff.

    The cutoff is the last training day. A feature that uses a later match differs between the two builds, so
    ``rows_differing`` should always be 0. A value that is null in only one build, or a row missing from the full
    build, also counts as a mismatch. Pass custom ``steps`` to audit modified feature code.
    """
    log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    train_matches = chronological_split(spark, data_dir).filter(col("split") == "train")
    cutoff = lit(train_matches.agg(F.max("estimated_match_date")).first()[0]).cast(
        "date"
    )

    timeline = to_timeline(clean(parse_matches(log)))
    within_cutoff = col("estimated_match_date") <= cutoff
    truncated = with_history_features(timeline.filter(within_cutoff), steps).alias(
        "shortened"
    )
    full = with_history_features(timeline, steps).filter(within_cutoff).alias("full")

    def is_mismatch(name: str) -> Column:
        truncated_value = col(f"shortened.{name}")
        full_value = col(f"full.{name}")
        return coalesce(
            F.abs(truncated_value - full_value) > 1e-9,
            ~truncated_value.eqNullSafe(full_value),
        )

    feature_stats = [
        struct(
            lit(name).alias("feature"),
            cutoff.alias("cutoff"),
            count("*").alias("rows_compared"),
            count_if(is_mismatch(name)).alias("rows_differing"),
            avg(f"shortened.{name}").alias("mean_value"),
        )
        for name in RESULT_FEATURES
    ]
    comparison = truncated.join(full, ROW_KEY, "left").agg(
        array(*feature_stats).alias("features")
    )
    return comparison.select(inline("features")).filter(col("rows_compared") > 0)
