"""Skew-resistant joins and group aggregates that keep partitions balanced in the presence of hot keys.

Each row is hashed to a salt, with one salt value per shuffle partition, and the other side is replicated only for the
salts that occur for each key. A rare key therefore costs one copy and a hot key is spread across the cluster, without
a list of hot keys, a broadcast or adaptive query execution. All functions evaluate ``df`` twice, so pass a scan or a
materialized table. As in any equi-join, null keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, pmod, xxhash64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` on salted keys to a ``lookup_df`` of any size that has few rows per key.

    The salt is a hash of the ``spread_by`` columns, which should vary within a key. ``how`` is an inner or any left
    join. A lookup whose estimated size is within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast instead.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold
    ):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("key_salt", pmod(xxhash64(*spread_by), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "key_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "key_salt"], how).drop(
        "key_salt"
    )


def count_based_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_count: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` with few rows per key, using precomputed counts instead of salting.

    ``row_count`` is the number of ``df`` rows that each lookup row joins to. Hot keys, those with over a quarter of
    an average partition's joined rows, are broadcast; there are at most four per partition. Only rows with other
    keys are shuffled. ``how`` is "inner" or "left".
    """
    max_hot_keys = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = (
        row_count > (lookup_df.agg(F.sum(row_count)).first()[0] or 0) // max_hot_keys
    )
    hot_lookup_df = broadcast(lookup_df.filter(is_hot))
    cold_joined_df = df.join(hot_lookup_df, list(join_keys), "left_anti").join(
        lookup_df.filter(~is_hot), list(join_keys), how
    )
    return df.join(hot_lookup_df, list(join_keys)).unionByName(cold_joined_df)


def with_group_count_and_min(
    df: DataFrame,
    group_keys: Sequence[str],
    spread_by: Sequence[str],
    least: Column | None = None,
) -> DataFrame:
    """Add each group's row count as ``group_rows`` and, if ``least`` is given, its minimum as ``group_least``.

    Gives the result of a window over ``group_keys``, but the window only runs on one partial aggregate per key and salt.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("key_salt", pmod(xxhash64(*spread_by), lit(num_salts)))
    group_window = Window.partitionBy(*group_keys)
    partial_aggs = [count("*").alias("group_rows")]
    final_aggs = {"group_rows": F.sum("group_rows").over(group_window)}
    if least is not None:
        partial_aggs.append(F.min(least).alias("group_least"))
        final_aggs["group_least"] = F.min("group_least").over(group_window)
    group_stats_df = (
        salted_df.groupBy(*group_keys, "key_salt")
        .agg(*partial_aggs)
        .withColumns(final_aggs)
    )
    return salted_df.join(group_stats_df, [*group_keys, "key_salt"]).drop("key_salt")
