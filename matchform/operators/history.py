"""Exact, skew-tolerant window aggregates over each player's prior matches.

A real career has a few thousand rows, which a window partitioned by player handles well. A hot key such as a
placeholder name can hold a third of all rows, which a single task would have to sort. The cases are handled separately:

* Non-skewed histories are shuffled once, by player, and every window reuses that partitioning.
* Long (skewed) histories are range-partitioned into buckets. Each bucket is pre-aggregated, the partial aggregates
  of all preceding buckets are merged into a seed row, and the windows then run within each bucket.

Skew handling is transparent to feature steps, which call :func:`with_prior_aggregates` and :func:`with_rolling_min`
and are applied through :func:`with_history_features`.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from matchform.operators.matches import HISTORY_ORDER
from matchform.sources.scratch import new_scratch_dir

# Up to this row count, sorting a history in one task is faster than bucketing it. A history just over the threshold
# is split into about four buckets, and a longer one into more, up to one per shuffle partition.
LONG_HISTORY_CONFIG_KEY = "spark.matchform.longHistoryRows"
DEFAULT_LONG_HISTORY_ROWS = 100_000
BUCKETS_PER_LONG_HISTORY = 4

# Target rows per task. A task buffers its rows once per sort, so the task count scales with the timeline size.
ROWS_PER_TASK_CONF = "spark.matchform.historyRowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Helper columns added only to long histories: the bucket ID and a row ID that increases in history order.
BUCKET_COLUMN = "history_slice"
ROW_ID_COLUMN = "history_row_id"


def with_history_features(
    timeline: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply feature steps to the timeline. Each step adds columns and must not depend on another step's output.

    Hot keys are detected first from per-player row counts. Each has more rows than an average partition, so there
    are fewer hot keys than partitions, which bounds the data collected to the driver. Their rows are materialized
    with every column of ``timeline``, so select only the required columns beforehand. The partition count scales
    with the timeline size so that each task's sorts fit in memory.
    """
    spark = timeline.sparkSession
    skew_threshold = int(
        spark.conf.get(LONG_HISTORY_CONFIG_KEY, str(DEFAULT_LONG_HISTORY_ROWS))
    )
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    player_counts = timeline.groupBy("player").count()
    total_rows = player_counts.agg(F.sum("count").alias("count"))
    rows_per_partition = least(
        total_rows.scalar() / shuffle_partitions, lit(rows_per_task)
    )
    skewed_players = player_counts.filter(
        col("count") > greatest(rows_per_partition, lit(skew_threshold))
    )
    skew_stats = skewed_players.agg(
        total_rows.scalar(), collect_list(struct("player", "count"))
    ).first()
    num_tasks = math.ceil((skew_stats[0] or 0) / rows_per_task)
    hot_key_counts = dict(skew_stats[1])
    max_buckets = max(shuffle_partitions, num_tasks)

    player = col("player")
    non_null_hot_keys = [key for key in hot_key_counts if key is not None]
    is_hot_key = when(player.isNull(), None in hot_key_counts).otherwise(
        player.isin(non_null_hot_keys)
    )
    non_skewed = timeline.filter(~is_hot_key)
    # Without an explicit count, AQE coalesces partitions by compressed size, leaving too many rows per task to sort.
    # Rely on AQE only if the timeline fits in one task. Otherwise, round the count up to full waves of tasks.
    if num_tasks > 1:
        parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        non_skewed = non_skewed.repartition(
            math.ceil(num_tasks / parallelism) * parallelism, "player"
        )
    else:
        non_skewed = non_skewed.repartition("player")
    for step in steps:
        non_skewed = step(non_skewed)
    if not hot_key_counts:
        return non_skewed

    # Range bounds are sampled and nondeterministic, so materialize the buckets before using them.
    num_buckets = min(
        max_buckets,
        math.ceil(
            BUCKETS_PER_LONG_HISTORY * sum(hot_key_counts.values()) / skew_threshold
        ),
    )
    buckets_path = new_scratch_dir(spark, "history-slices")
    (
        timeline.filter(is_hot_key)
        .repartitionByRange(num_buckets, "player", *HISTORY_ORDER)
        .sortWithinPartitions("player", *HISTORY_ORDER)
        .withColumns(
            {
                BUCKET_COLUMN: spark_partition_id(),
                ROW_ID_COLUMN: monotonically_increasing_id(),
            }
        )
        .write.parquet(buckets_path)
    )
    bucketed = spark.read.parquet(buckets_path).withMetadata(
        BUCKET_COLUMN, {"slices": num_buckets}
    )

    # Each step starts from the materialized buckets, so it reads and shuffles only the columns it needs. The results
    # are co-partitioned by bucket, so joining them needs no extra shuffle.
    joined = steps[0](bucketed)
    for step in steps[1:]:
        joined = joined.join(
            step(bucketed).drop(*timeline.columns).hint("merge"),
            [BUCKET_COLUMN, ROW_ID_COLUMN],
        )
    return non_skewed.unionByName(joined.drop(BUCKET_COLUMN, ROW_ID_COLUMN))


def with_prior_aggregates(
    df: DataFrame,
    same: Sequence[str] = (),
    total: Mapping[str, Column] | None = None,
    lowest: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over prior rows, partitioned by player and the ``same`` columns.

    ``total``, ``lowest`` and ``latest`` map output column names to expressions aggregated with sum, min and last,
    respectively. All three ignore nulls. If there are no prior values, or the player or any ``same`` column is
    null, sums are 0 and the other aggregates are null. A row with a null ``match_won`` is an unplayed match: it
    receives aggregates but does not contribute to those of other rows.
    """
    total, lowest, latest = total or {}, lowest or {}, latest or {}
    keys = ["player", *same]
    is_eligible = col("match_won").isNotNull()
    for key in keys:
        is_eligible &= col(key).isNotNull()
    df = df.withColumns(
        {
            name: when(is_eligible, value)
            for name, value in {**total, **lowest, **latest}.items()
        }
    )

    commutative_aggregates = {name: F.sum(name) for name in total} | {
        name: F.min(name) for name in lowest
    }
    aggregates = commutative_aggregates | {
        name: last(name, ignorenulls=True) for name in latest
    }

    def build_window_exprs(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        prior_window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: aggregate.over(prior_window) for name, aggregate in aggregates.items()
        }

    if BUCKET_COLUMN not in df.columns:
        return df.withColumns(build_window_exprs(keys, HISTORY_ORDER)).fillna(
            0, list(total)
        )

    bucket_aggregates = df.groupBy(*keys, BUCKET_COLUMN).agg(
        *[aggregate.alias(name) for name, aggregate in commutative_aggregates.items()],
        *[
            max_by(name, when(col(name).isNotNull(), col(ROW_ID_COLUMN))).alias(name)
            for name in latest
        ],
    )
    seed_rows = bucket_aggregates.withColumns(build_window_exprs(keys, [BUCKET_COLUMN]))
    num_buckets = df.schema[BUCKET_COLUMN].metadata["slices"]
    # Seed rows have a null row ID, so they sort first within their bucket.
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .repartitionById(num_buckets, BUCKET_COLUMN)
        .withColumns(build_window_exprs([*keys, BUCKET_COLUMN], [ROW_ID_COLUMN]))
        .filter(col(ROW_ID_COLUMN).isNotNull())
        .fillna(0, list(total))
    )


def with_rolling_min(
    df: DataFrame, output_col: str, value: Column, days: int
) -> DataFrame:
    """Add the per-player minimum ``value`` from 1 to ``days`` days before each row, or null if there is none."""
    value = when(col("player").isNotNull(), value)
    rolling_window = (
        Window.partitionBy("player").orderBy("day_number").rangeBetween(-days, -1)
    )
    if BUCKET_COLUMN not in df.columns:
        return df.withColumn(output_col, F.min(value).over(rolling_window))

    # Pre-aggregate to one row per player, day and bucket so the date range bounds the window partition size.
    day_keys = ["player", "day_number", BUCKET_COLUMN]
    daily_min = df.groupBy(*day_keys).agg(F.min(value).alias(output_col))
    daily_min = daily_min.withColumn(output_col, F.min(output_col).over(rolling_window))
    num_buckets = df.schema[BUCKET_COLUMN].metadata["slices"]
    daily_min = daily_min.repartitionById(num_buckets, BUCKET_COLUMN).hint(
        "shuffle_hash"
    )
    return df.repartitionById(num_buckets, BUCKET_COLUMN).join(
        daily_min, day_keys, "left"
    )
