"""Exact global row indexing without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from matchform.sources.scratch import checkpointed


def with_global_row_index(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Add each row's exact 0-based ``position`` and the total ``row_count``. ``sort_keys`` must have no ties.

    A global ``row_number()`` would move every row to a single partition. Instead, rows are range-partitioned, sorted
    and numbered within each partition, and only per-partition statistics are collected to compute offsets. Range
    boundaries are sampled and nondeterministic, so the partitions are checkpointed before they are counted. The
    result is sorted.
    """
    partitioned_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "range_id": spark_partition_id(),
                "position": monotonically_increasing_id(),
            }
        )
        .transform(checkpointed)
    )
    partition_stats = sorted(
        partitioned_df.groupBy("range_id").agg(count("*"), F.min("position")).collect()
    )

    offsets = [0] * (partition_stats[-1].range_id + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, partition_size, first_position in partition_stats:
        offsets[partition_id] = row_count - first_position
        row_count += partition_size
    position = col("position") + get(lit(offsets), "range_id")
    return partitioned_df.withColumns(
        {"position": position, "row_count": lit(row_count).cast("long")}
    ).drop("range_id")
