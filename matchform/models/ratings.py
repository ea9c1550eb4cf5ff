"""Player ratings that adjust for opponent strength, which plain win rates ignore.

Both methods iterate over matchups: one row per player and opponent, regardless of how many games they played.
Ratings stay distributed: each iteration joins them to the matchups and aggregates by player. Every iteration is
written to the shared checkpoint directory, which truncates lineage, tolerates executor loss, and gives Spark accurate
size statistics for the ratings. Joins are salted to handle skewed keys such as placeholder names.
"""

import json
import math
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    trunc,
    try_element_at,
    xxhash64,
)

from matchform.operators.matches import clean, to_timeline
from matchform.operators.skew import count_based_skew_join
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import new_scratch_dir, materialize

MAX_ITERATIONS = 1_000

# All ratings update simultaneously, so without damping two players who mostly play each other would oscillate forever.
DAMPING_FACTOR = 0.85

# Each player gets enough salts that the matchups of one salt fill at most roughly this fraction of a shuffle partition.
SALT_PARTITION_FRACTION = 0.125
MIN_ROWS_PER_SALT = 100

# Each Bradley-Terry task holds the ratings of two player blocks in memory. Every extra block adds two copies of each
# rating per iteration, so use only as many blocks as needed to saturate the cores and bound task memory.
MIN_BLOCKS = 4
MAX_PLAYERS_PER_BLOCK = 1_500_000

INITIAL_ELO = 1500.0
ELO_K_FACTOR = 32.0
MAX_MONTHLY_ELO_CHANGE = 700.0
MONTHS_PER_SNAPSHOT = 12


def _aggregate_matchups(match_log: DataFrame, *period_cols: Column) -> DataFrame:
    """Count games and wins per player and opponent. A game is a completed match between two distinct named players."""
    games = clean(parse_matches(match_log)).filter(
        (col("winner_name") != col("loser_name")) & ~col("retirement_or_wo")
    )
    return (
        to_timeline(games)
        .groupBy(*period_cols, "player", "opponent")
        .agg(count("*").alias("games"), F.sum("match_won").alias("wins"))
    )


def _find_skewed_players(
    matchups: DataFrame, period: Column
) -> dict[str, dict[str, int]]:
    """Return the salt count of each player who needs more than one salt, keyed by ``period``.

    Each skewed player fills a fixed fraction of a shuffle partition, so the number of partitions and periods bounds
    the rows collected to the driver.
    """
    num_partitions = int(matchups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both_names = array("player", "opponent").cast("array<string>")
    names = matchups.select(period.alias("period"), explode(both_names).alias("name"))
    rows_per_salt = greatest(
        count("*") * SALT_PARTITION_FRACTION / num_partitions, lit(MIN_ROWS_PER_SALT)
    ).alias("rows_per_salt")
    row_counts = (
        names.groupBy("period", "name")
        .count()
        .join(broadcast(names.groupBy("period").agg(rows_per_salt)), "period")
    )
    salt_counts = row_counts.select(
        "period", "name", ceil(col("count") / col("rows_per_salt")).alias("salts")
    )
    salt_counts_by_period = {}
    for row in salt_counts.filter(
        col("name").isNotNull() & (col("salts") > 1)
    ).collect():
        salt_counts_by_period.setdefault(row.period, {})[row.name] = row.salts
    return salt_counts_by_period


def with_ratings(
    matchups: DataFrame,
    ratings: DataFrame,
    initial: float,
    salt_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``rating`` and ``opponent_rating`` columns, defaulting to ``initial`` for unrated players.

    Only skewed keys are salted, so each matchup is shuffled at most once per side. ``salt_counts`` is computed
    if not provided.
    """
    if salt_counts is None:
        salt_counts = _find_skewed_players(matchups, lit("all")).get("all", {})

    def get_salt_count(name: str) -> Column:
        salt_count_map = from_json(
            lit(json.dumps(dict(salt_counts))), "map<string, bigint>"
        )
        return coalesce(
            try_element_at(salt_count_map, col(name).cast("string")), lit(1)
        )

    for side, other_side, rating_col in [
        ("opponent", "player", "opponent_rating"),
        ("player", "opponent", "rating"),
    ]:
        lookup = ratings.select("player", "rating").toDF(side, rating_col)
        if salt_counts:
            lookup = lookup.withColumn(
                "salt", explode(sequence(lit(0), get_salt_count(side) - 1))
            )
            matchups = matchups.withColumn(
                "salt", pmod(xxhash64(other_side), get_salt_count(side))
            )
        matchups = matchups.join(
            lookup, [side, "salt"] if salt_counts else [side], "left"
        ).drop("salt")
    return matchups.fillna(initial, ["rating", "opponent_rating"])


def _assign_player_indices(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a ``name``-to-``number`` lookup and the matchups in both directions, with names replaced by indices.

    ``pairs`` must be materialized and contain each matchup in one direction only.
    """
    name_counts = (
        pairs.select(explode(array("player", "opponent")).alias("name"))
        .groupBy("name")
        .count()
    )
    player_indices = materialize(
        name_counts.withColumn("number", monotonically_increasing_id()),
        "player-numbers",
    )
    for side in ["player", "opponent"]:
        joined = count_based_skew_join(
            pairs, player_indices.withColumnRenamed("name", side), [side], col("count")
        )
        pairs = materialize(
            joined.withColumn(side, col("number")).select(pairs.columns),
            "numbered-meetings",
        )
    reversed_pairs = pairs.withColumns(
        {
            "player": col("opponent"),
            "opponent": col("player"),
            "wins": col("games") - col("wins"),
        }
    )
    return player_indices.drop("count"), pairs.unionByName(reversed_pairs)


def _block_index(name: str, salt: Column, num_blocks: int) -> Column:
    """Return the block index (grid row or column) for the player in column ``name`` and the given salt."""
    return pmod(F.hash(name).cast("long") + salt, lit(num_blocks)).cast("int")


def _create_bucket_join_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session in which joining on a superset of a table's bucket columns does not shuffle it."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def store_bucketed(matchups: DataFrame, path: str) -> DataFrame:
    """Hash players into blocks and write the matchups as a 2D grid, with one bucket per ``cell`` (pair of blocks).

    Each player spans ``salts`` blocks, scaled by opponent count: most span one, while a placeholder name spans all.
    Each player with multiple salts fills a fixed fraction of a cell, so the number of cells bounds the broadcast
    size.
    """
    spark = matchups.sparkSession
    opponent_counts = materialize(matchups.groupBy("player").count(), "opponent-counts")
    num_players, total_rows = opponent_counts.agg(count("*"), F.sum("count")).first()
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = max(
        MIN_BLOCKS,
        math.ceil(math.sqrt(num_cores)),
        math.ceil(num_players / MAX_PLAYERS_PER_BLOCK),
    )
    num_buckets = num_blocks * num_blocks

    rows_per_salt = max(
        math.ceil(SALT_PARTITION_FRACTION * (total_rows or 0) / num_buckets), 1
    )
    salt_count = least(ceil(col("count") / rows_per_salt), lit(num_blocks))
    skewed_players = opponent_counts.select("player", salt_count.alias("salts")).filter(
        col("salts") > 1
    )
    salted = (
        matchups.join(broadcast(skewed_players), "player", "left")
        .join(
            broadcast(skewed_players.toDF("opponent", "opponent_salts")),
            "opponent",
            "left",
        )
        .fillna(1, ["salts", "opponent_salts"])
    )
    row_block = _block_index("player", pmod(xxhash64("opponent"), "salts"), num_blocks)
    col_block = _block_index(
        "opponent", pmod(xxhash64("player"), "opponent_salts"), num_blocks
    )

    # Spark assigns buckets by hash, so choose cell labels that hash to distinct buckets.
    candidates_by_bucket = spark.range(64 * num_buckets).groupBy(
        pmod(F.hash("id"), lit(num_buckets))
    )
    cell_labels = sorted(label for _, label in candidates_by_bucket.min("id").collect())
    cell = get(lit(cell_labels), row_block * num_blocks + col_block).cast("long")

    table_name = f"meetings_{uuid.uuid4().hex}"
    (
        salted.select(
            *matchups.columns,
            "salts",
            cell.alias("cell", metadata={"labels": cell_labels}),
        )
        .repartition(num_buckets, "cell")
        .write.bucketBy(num_buckets, "cell")
        .saveAsTable(table_name, format="parquet", path=path)
    )
    bucketed = _create_bucket_join_session(spark).table(table_name)
    # This drops only the catalog entry. The files remain, and the DataFrame keeps its bucketing metadata.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def with_next_ratings(bucketed: DataFrame, player_ratings: DataFrame) -> DataFrame:
    """Join each side's ``next_rating`` to the output of ``store_bucketed`` as ``rating`` and ``opponent_rating``.

    The matchups are not shuffled. Each rating is replicated to the cells in its player's grid row and column,
    regardless of opponent count.
    """
    cell_labels = bucketed.schema["cell"].metadata["labels"]
    num_blocks = math.isqrt(len(cell_labels))
    salted = player_ratings.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    replicated = salted.withColumn("other", explode(lit(list(range(num_blocks)))))
    player_block = _block_index("player", col("salt"), num_blocks)
    other_block = col("other")

    def partition_by_cell(
        row_block: Column, col_block: Column, side: str, name: str
    ) -> DataFrame:
        cell = get(lit(cell_labels), row_block * num_blocks + col_block).cast("long")
        ratings = replicated.select(cell, "player", "next_rating").toDF(
            "cell", side, name
        )
        return ratings.repartition(len(cell_labels), "cell").hint("shuffle_hash")

    player_lookup = partition_by_cell(player_block, other_block, "player", "rating")
    opponent_lookup = partition_by_cell(
        other_block, player_block, "opponent", "opponent_rating"
    )
    return bucketed.join(opponent_lookup, ["cell", "opponent"]).join(
        player_lookup, ["cell", "player"]
    )


def player_strength_ratings(
    spark: SparkSession, data_dir: str, tolerance: float = 0.004
) -> DataFrame:
    """Fit Bradley-Terry ratings: a player rated a beats one rated b with probability 1 / (1 + e^(b - a)).

    A prior of one win and one loss against a rating of 0 keeps every player's rating finite.
    The fit converges when every player's expected wins are within ``tolerance`` per game of their actual wins. The
    update rule follows Newman, "Efficient computation of rankings from pairwise comparisons" (2023).

    Every iteration scans all matchups, so player names are replaced by integer indices until the final result.
    """
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    work_dir = new_scratch_dir(spark, "strength-ratings")
    player_indices, indexed_matchups = _assign_player_indices(
        materialize(
            _aggregate_matchups(match_log).filter(col("player") < col("opponent")),
            "meetings",
        )
    )
    matchups = store_bucketed(indexed_matchups, f"{work_dir}/buckets")

    games = col("games")
    wins = col("wins")
    rating = col("rating")
    win_prob = 1 / (1 + exp(col("opponent_rating") - rating))
    prior_win_prob = 1 / (1 + exp(-rating))
    weighted_wins = F.sum(wins * (1 - win_prob)) + (1 - prior_win_prob)
    weighted_losses = F.sum((games - wins) * win_prob) + prior_win_prob
    exceeds_tolerance = F.abs(col("expected_wins") - (wins + 1)) > tolerance * (
        games + 2
    )

    rated_matchups = matchups.withColumns(
        {"rating": lit(0.0), "opponent_rating": lit(0.0)}
    )
    for iteration in range(MAX_ITERATIONS):
        rating_updates = rated_matchups.groupBy("player", "salts", "rating").agg(
            F.sum(games).alias("games"),
            F.sum(wins).alias("wins"),
            (F.sum(games * win_prob) + 2 * prior_win_prob).alias("expected_wins"),
            (rating + DAMPING_FACTOR * log(weighted_wins / weighted_losses)).alias(
                "next_rating"
            ),
        )
        rating_updates.write.parquet(f"{work_dir}/step-{iteration}")
        player_ratings = spark.read.schema(rating_updates.schema).parquet(
            f"{work_dir}/step-{iteration}"
        )
        if player_ratings.filter(exceeds_tolerance).isEmpty():
            named_ratings = player_ratings.join(
                player_indices.withColumnRenamed("number", "player"), "player"
            )
            return named_ratings.select(
                col("name").alias("player"), "games", "wins", "rating", "expected_wins"
            )

        rated_matchups = with_next_ratings(matchups, player_ratings)
    raise RuntimeError(f"The ratings did not settle in {MAX_ITERATIONS} steps")


def monthly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings with one update per player and month, based on the ratings at the start of that month.

    The K-factor is ``ELO_K_FACTOR``, reduced when a player's games in a month could otherwise total more than
    ``MAX_MONTHLY_ELO_CHANGE`` points. Each month depends on earlier ones, so months run sequentially. Each reads only
    its own partition and writes only its active players; a snapshot of all ratings is written every
    ``MONTHS_PER_SNAPSHOT`` months.
    """
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    work_dir = new_scratch_dir(spark, "elo-ratings")
    matchups = _aggregate_matchups(
        match_log, trunc("estimated_match_date", "month").cast("string").alias("month")
    )
    matchups.hint("rebalance", "month").write.partitionBy("month").parquet(
        f"{work_dir}/meetings"
    )
    matchups = spark.read.schema(matchups.schema).parquet(f"{work_dir}/meetings")
    months = sorted(row.month for row in matchups.select("month").distinct().collect())
    salt_counts_by_month = _find_skewed_players(matchups, col("month"))

    games = F.sum("games")
    wins = F.sum("wins")
    rating = col("rating")
    expected_wins = F.sum(
        col("games") / (1 + F.pow(10.0, (col("opponent_rating") - rating) / 400))
    )
    rating_change = least(lit(ELO_K_FACTOR), MAX_MONTHLY_ELO_CHANGE / games) * (
        wins - expected_wins
    )
    monthly_aggs = [
        F.max(col("month").cast("date")).alias("month_start"),
        games.alias("games"),
        wins.alias("wins"),
        (rating + rating_change).alias("rating_after"),
    ]
    latest_rating_aggs = [
        F.max("month_start").alias("month_start"),
        max_by("rating_after", "month_start").alias("rating_after"),
    ]

    schema = "player string, month_start date, games bigint, wins bigint, rating_before double, rating_after double"
    result_paths, recent_paths = [], []
    for month in months:
        latest_ratings = (
            spark.read.schema(schema)
            .parquet(*recent_paths)
            .groupBy("player")
            .agg(*latest_rating_aggs)
        )
        if len(recent_paths) > MONTHS_PER_SNAPSHOT:
            recent_paths = [f"{work_dir}/standings-{month}"]
            latest_ratings.write.parquet(*recent_paths)
            latest_ratings = spark.read.parquet(*recent_paths)
        ratings = latest_ratings.withColumnRenamed("rating_after", "rating")
        rated_matchups = with_ratings(
            matchups.filter(col("month") == month),
            ratings,
            INITIAL_ELO,
            salt_counts_by_month.get(month, {}),
        )
        results = (
            rated_matchups.groupBy("player", "rating")
            .agg(*monthly_aggs)
            .withColumnRenamed("rating", "rating_before")
        )
        result_paths.append(f"{work_dir}/results-{month}")
        recent_paths.append(result_paths[-1])
        results.write.parquet(result_paths[-1])
    return spark.read.schema(schema).parquet(*result_paths)
