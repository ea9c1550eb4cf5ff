"""Tests for the number of rows each task sorts when computing history features."""

from collections import Counter

from pyspark.sql.functions import col, lit, spark_partition_id

from matchform.operators.history import with_prior_aggregates, with_history_features


def test_partition_size_stays_bounded_for_large_timeline(spark):
    session = spark.newSession()
    session.conf.set("spark.matchform.historyRowsPerTask", "200")
    timeline = session.range(6_000).select(
        (col("id") % 2_000).cast("string").alias("player"),
        col("id").alias("day_number"),
        lit(4).alias("round_order"),
        col("id").alias("match_id"),
        lit(1).alias("match_won"),
    )
    result = with_history_features(
        timeline, [lambda df: with_prior_aggregates(df, total={"earlier": lit(1)})]
    )
    rows = result.withColumn("task", spark_partition_id()).collect()

    assert sorted((row.match_id, row.earlier) for row in rows) == [
        (i, i // 2_000) for i in range(6_000)
    ]
    assert max(Counter(row.task for row in rows).values()) < 400


def test_many_shuffle_partitions_are_not_coalesced_into_oversized_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.matchform.historyRowsPerTask", "200")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    timeline = session.range(6_000).select(
        (col("id") % 2_000).cast("string").alias("player"),
        col("id").alias("day_number"),
        lit(4).alias("round_order"),
        col("id").alias("match_id"),
        lit(1).alias("match_won"),
    )
    result = with_history_features(
        timeline, [lambda df: with_prior_aggregates(df, total={"earlier": lit(1)})]
    )
    rows = result.withColumn("task", spark_partition_id()).collect()

    assert sorted((row.match_id, row.earlier) for row in rows) == [
        (i, i // 2_000) for i in range(6_000)
    ]
    assert max(Counter(row.task for row in rows).values()) < 400
