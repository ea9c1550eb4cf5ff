"""Tests that rating lookups shuffle no more data than the player and opponent joins require."""

from pyspark.sql.functions import col, expr, spark_partition_id

from matchform.models.ratings import (
    player_strength_ratings,
    store_bucketed,
    with_next_ratings,
    with_ratings,
)
from tests.tables import assign_match_ids, make_match_record, write_tables


def test_rating_lookup_without_broadcast_scans_matchups_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    players_df = session.range(500).withColumnRenamed("id", "player")
    players_df.withColumn("opponent", 499 - col("player")).write.parquet(
        f"{tmp_path}/meetings"
    )
    ratings_df = players_df.withColumn("rating", col("player").cast("double"))
    rated_df = with_ratings(
        session.read.parquet(f"{tmp_path}/meetings"), ratings_df, initial=0.0
    )

    assert (
        rated_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert sorted((row.rating, row.opponent_rating) for row in rated_df.collect()) == [
        (n, 499 - n) for n in range(500)
    ]


def test_strength_rating_iterations_shuffle_no_string_columns(
    spark, tmp_path, monkeypatch
):
    input_dtypes = set()

    def spy_with_next_ratings(bucketed_df, players_df):
        input_dtypes.update(
            dtype for _, dtype in bucketed_df.dtypes + players_df.dtypes
        )
        return with_next_ratings(bucketed_df, players_df)

    monkeypatch.setattr(
        "matchform.models.ratings.with_next_ratings", spy_with_next_ratings
    )
    match_log = assign_match_ids(
        [make_match_record(0, "A", "B")] * 2
        + [make_match_record(0, "B", "A"), make_match_record(0, "C", "B")]
    )
    rows = player_strength_ratings(
        spark, write_tables(tmp_path, match_log=match_log)
    ).collect()

    assert input_dtypes and "string" not in input_dtypes
    assert sorted(row[:3] for row in rows) == [("A", 3, 2), ("B", 4, 1), ("C", 1, 1)]


def test_rating_iteration_does_not_shuffle_bucketed_matchups(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    all_pairs_df = session.range(40 * 40).select(
        (col("id") % 40).alias("player"), expr("id div 40").alias("opponent")
    )
    bucketed_df = store_bucketed(all_pairs_df, f"{tmp_path}/buckets")
    players_df = bucketed_df.select(
        "player", "salts", col("player").cast("double").alias("next_rating")
    ).distinct()
    rated_df = with_next_ratings(
        bucketed_df.withColumn("file", col("_metadata.file_name")),
        players_df.checkpoint(),
    )
    rows = rated_df.withColumn("task", spark_partition_id()).collect()

    assert sorted((row.rating, row.opponent_rating) for row in rows) == [
        divmod(n, 40) for n in range(40 * 40)
    ]
    assert (
        len({(row.file, row.task) for row in rows})
        == len({row.task for row in rows})
        >= 16
    )
    assert session.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
