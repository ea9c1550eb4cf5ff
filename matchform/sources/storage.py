"""Storage utilities: CSV options, completion markers, and Parquet tables that support upserts and deletes."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from matchform.sources.scratch import checkpointed, hadoop_path

logger = logging.getLogger(__name__)

# A Unicode noncharacter, for CSV options that need a character that never appears in the data.
SENTINEL_CHAR = "\uffff"

# Escape quotes by doubling them. By default the parser also treats a NUL next to a quote as an escape and drops it.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": SENTINEL_CHAR,
    "lineSep": "\n",
}

# Preserve whitespace on write. Multiline CSV files are not splittable, so limit the records per file.
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 500_000,
}

# For intermediate CSV files that only the job itself reads. Readers infer the codec from the file extension.
SCRATCH_CSV_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

# Read those files back, failing on any header or value that does not match the schema. The sentinel null value
# keeps quoted empty strings distinct from nulls.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "nullValue": SENTINEL_CHAR,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

SIGNATURE_FILE = "_INPUT"

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Each version of a bucketed table uses the smallest power-of-two bucket count that averages at most this many rows.
ROWS_PER_BUCKET = 500_000


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(
            f"Required columns are missing from {description}: {', '.join(missing)}"
        )


def list_completed_outputs(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int]]:
    """Yield the name and completion time of each committed subdirectory, in descending name order.

    Spark writes the ``_SUCCESS`` marker last, so partial output from an interrupted job is excluded.
    """
    fs, parent = hadoop_path(spark, folder)
    children = fs.listStatus(parent) if fs.exists(parent) else []
    for name in sorted(
        (child.getPath().getName() for child in children if child.isDirectory()),
        reverse=True,
    ):
        marker = parent.suffix(f"/{name}/_SUCCESS")
        if fs.exists(marker):
            yield name, fs.getFileStatus(marker).getModificationTime()


def checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate that changes when a row is inserted, updated or deleted."""
    # xxhash64 skips nulls, so also hash null flags to detect a value that moves to an adjacent column.
    row_hash = xxhash64(
        *[expr for name in sorted(df.columns) for expr in (df[name].isNull(), df[name])]
    )
    return concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28, 0)")))


def table_checksum(df: DataFrame) -> str:
    """Compute the ``checksum`` over all rows of ``df``."""
    return df.agg(checksum(df)).first()[0]


def write_signature(spark: SparkSession, folder: str, signature: str) -> None:
    """Record the input signature of a completed output directory. An empty signature invalidates it."""
    fs, path = hadoop_path(spark, f"{folder}/{SIGNATURE_FILE}")
    with closing(fs.create(path, True)) as stream:
        stream.writeBytes(signature)


def read_signature(spark: SparkSession, folder: str) -> str | None:
    """Return the signature that ``write_signature`` last recorded in ``folder``, if any."""
    fs, path = hadoop_path(spark, f"{folder}/{SIGNATURE_FILE}")
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return stream.readLine()


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a heavily partitioned Parquet table with one file listing task per core instead of one per partition."""
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_CONF)
    spark.conf.set(
        LISTING_PARALLELISM_CONF,
        min(int(original_parallelism), spark.sparkContext.defaultParallelism),
    )
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(LISTING_PARALLELISM_CONF, original_parallelism)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, target_partitions: DataFrame
) -> None:
    """Overwrite ``target_partitions`` with ``df`` in a Parquet table partitioned by the integer ``partition_col``.

    Other partitions are unchanged. An empty file is written for each emptied partition and for a new, empty table.
    """
    spark, (fs, table_path) = df.sparkSession, hadoop_path(df.sparkSession, path)
    table_exists = (
        fs.exists(table_path)
        and len(fs.globStatus(table_path.suffix(f"/{partition_col}=*"))) > 0
    )
    to_truncate = target_partitions.select(partition_col).join(
        df, partition_col, "left_anti"
    )
    if table_exists:
        to_truncate = to_truncate.join(
            spark.read.schema(df.schema).parquet(path), partition_col, "left_semi"
        )
    else:
        to_truncate = to_truncate.limit(int(df.isEmpty()))
    for (value,) in checkpointed(to_truncate).toLocalIterator():
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={value}"
        )
    writer = (
        df.hint("rebalance", partition_col)
        .write.partitionBy(partition_col)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").parquet(path)


class KeyedTable:
    """A merge-on-read Parquet table with one current row per key and atomic commits.

    Each upsert writes only changed rows and tombstones to a version directory that becomes visible once committed.
    A failure therefore leaves either the old or the new version, and files that readers may be using are never
    rewritten. Every ``compact_after`` upserts, a full snapshot is also written as the base for later reads.

    Incremental reads prune partitions if the table has an integer ``partition`` expression or ``bucket_by`` columns.
    Their values must be constant across all versions of a key. The bucket count scales with the size of each version,
    so a small batch scans a smaller fraction of the table as it grows. Partitioned and bucketed tables require a
    ``schema``, which also lets any table be read as empty before its first upsert.

    Key comparison is null-safe. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        partition: Column | None = None,
        bucket_by: Sequence[str] = (),
        compact_after: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.is_bucketed = bool(bucket_by)
        self.partition = xxhash64(*bucket_by) if bucket_by else partition
        self.compact_after = compact_after
        self.same_key = [
            col(f"stored.{key}").eqNullSafe(col(f"other.{key}")) for key in keys
        ]
        self.written: set[str] = set()

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if the table does not exist yet."""
        for name, _ in list_completed_outputs(self.spark, self.path):
            return int(name.partition("-")[0])
        return -1

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.last_version() >= 0

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` is committed. Only the latest is ever replayed, so an older version raises."""
        last_version = self.last_version()
        if version < last_version:
            raise ValueError(
                f"{self.path} is past version {version}; was its stream's checkpoint replaced?"
            )
        return version == last_version

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the partitions or buckets that the rows of ``near`` map to.

        The snapshot is not shuffled as long as the changes are small enough to broadcast.
        """
        snapshot, *upserts = self._live_versions(near)
        if not upserts:
            return self._present(snapshot)
        changes = reduce(DataFrame.unionByName, upserts)
        unchanged = snapshot.alias("stored").join(
            changes.alias("other"), self.same_key, "left_anti"
        )
        changes = self._newest(changes) if len(upserts) > 1 else changes
        return self._present(unchanged).unionByName(self._present(changes))

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``."""
        versions = reduce(DataFrame.unionByName, self._live_versions(df)).alias(
            "stored"
        )
        lookup_keys = df.select(*self.keys).distinct().alias("other")
        return self._present(
            self._newest(versions.join(lookup_keys, self.same_key, "left_semi"))
        )

    def upsert(
        self,
        changes: DataFrame,
        version: int | None = None,
        deletions: DataFrame | None = None,
        row_count: int | None = None,
    ) -> None:
        """Upsert ``changes`` by key and delete the keys in ``deletions``.

        Keys must be unique across both inputs, and ``deletions`` must also include the partition or bucket columns.
        ``version`` defaults to the next version number. Streams pass their batch ID instead: an already committed
        version is skipped, so replaying a batch after a restart is idempotent.

        Bucketed tables need the combined ``row_count`` of both inputs; omitting it costs an extra evaluation.
        """
        if version is None:
            version = self.last_version() + 1
        elif self.has_version(version):
            # A stateful stream only commits its state if the batch is evaluated, so force that with a no-op write.
            changes.write.format("noop").mode("append").save()
            return
        if not self.exists():
            self._write(changes, version, "snapshot", row_count=row_count)
            return
        self._write(changes, version, "changes", deletions, row_count)
        if len(self._live_paths()) > self.compact_after:
            self.compact()

    def delete(self, df: DataFrame) -> None:
        """Delete the keys in ``df``. The data remains in older versions until ``compact`` and ``vacuum`` run."""
        self.upsert(self.read().limit(0), deletions=df)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, self.last_version() + 1, "snapshot")

    def compact(self) -> None:
        """Write the current rows as a new snapshot if there are changes since the last one."""
        if len(self._live_paths()) > 1:
            self._write(self.read().hint("rebalance"), self.last_version(), "snapshot")

    def vacuum(self) -> list[str]:
        """Delete version directories written by this instance that a later snapshot has superseded.

        Superseded directories from earlier runs are kept, because this run does not own them and they may still have
        readers. The table no longer needs them, so their paths are logged and returned.
        """
        committed_paths = {
            f"{self.path}/{name}"
            for name, _ in list_completed_outputs(self.spark, self.path)
        }
        stale_paths = (
            committed_paths.difference(self._live_paths()) if committed_paths else set()
        )
        for folder in sorted(stale_paths & self.written):
            fs, path = hadoop_path(self.spark, folder)
            fs.delete(path, True)
        if retained_paths := sorted(stale_paths - self.written):
            logger.warning(
                "Earlier runs left replaced versions that may be removed: %s",
                ", ".join(retained_paths),
            )
        return retained_paths

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        deletions: DataFrame | None = None,
        row_count: int | None = None,
    ) -> None:
        partition_cols = (
            [] if self.partition is None else [self.partition.alias("part")]
        )
        df = df.select("*", *partition_cols, lit(False).alias("is_deleted"))
        if deletions is not None:
            tombstones = deletions.select(
                *self.keys, *partition_cols, lit(True).alias("is_deleted")
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        if self.is_bucketed:
            row_count = df.count() if row_count is None else row_count
            # Bucket IDs lie in [num_buckets, 2 * num_buckets), so the bucket count can be derived from any ID.
            num_buckets = 1 << ((max(row_count, 1) - 1) // ROWS_PER_BUCKET).bit_length()
            df = df.withColumn("part", pmod("part", lit(num_buckets)) + num_buckets)
        df = df.withColumn("table_version", lit(version).cast("long"))
        writer = df.write
        if partition_cols:
            writer = (
                df.hint("rebalance", "part")
                .sortWithinPartitions("part", *self.keys)
                .write.partitionBy("part")
            )
        folder = f"{self.path}/{version:010d}-{kind}"
        writer.mode("overwrite").parquet(folder)
        self.written.add(folder)

    def _live_versions(self, near: DataFrame | None) -> list[DataFrame]:
        """Read the latest snapshot and each later upsert, pruned to the partitions of ``near`` if given."""
        if self.schema is None:
            versions = [self.spark.read.parquet(path) for path in self._live_paths()]
            default_cols = {"is_deleted": lit(False)}
            return [
                df if "is_deleted" in df.columns else df.withColumns(default_cols)
                for df in versions
            ]
        metadata_schema = StructType.fromDDL(
            "is_deleted boolean, table_version long, part long"
        )
        reader = self.spark.read.schema(StructType([*self.schema, *metadata_schema]))
        if not self.exists():
            return [reader.parquet().drop("part")]
        paths = self._live_paths()
        if near is None or self.partition is None:
            return [reader.parquet(path).drop("part") for path in paths]
        parts_by_path = zip(paths, self._partitions_of(near, paths))
        return [
            reader.parquet(path).filter(col("part").isin(parts)).drop("part")
            for path, parts in parts_by_path
        ]

    def _partitions_of(self, df: DataFrame, paths: list[str]) -> list[list[int]]:
        """Return the partition values that the rows of ``df`` map to in each version directory."""
        if not self.is_bucketed:
            return [
                [part for (part,) in df.select(self.partition).distinct().collect()]
            ] * len(paths)
        counts = [self._bucket_count(path) for path in paths]
        buckets = [
            part
            for (part,) in df.select(pmod(self.partition, lit(max(counts))))
            .distinct()
            .collect()
        ]
        return [sorted({part % count + count for part in buckets}) for count in counts]

    def _bucket_count(self, folder: str) -> int:
        fs, path = hadoop_path(self.spark, folder)
        parts = fs.globStatus(path.suffix("/part=*"))
        return (
            1 << (int(parts[0].getPath().getName().partition("=")[2]).bit_length() - 1)
            if len(parts)
            else 1
        )

    def _live_paths(self) -> list[str]:
        """Return the paths of the latest committed snapshot and all later changes, in version order."""
        paths = []
        for name, _ in list_completed_outputs(self.spark, self.path):
            paths.insert(0, f"{self.path}/{name}")
            if name.endswith("-snapshot"):
                return paths
        raise FileNotFoundError(f"No table has been stored at {self.path}")

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest record for each key."""
        values = struct(*versions.drop(*self.keys, "table_version").columns)
        latest = versions.groupBy(*self.keys).agg(
            max_by(values, "table_version").alias("values")
        )
        return latest.select(*self.keys, "values.*")

    @staticmethod
    def _present(df: DataFrame) -> DataFrame:
        return df.filter(~col("is_deleted").eqNullSafe(True)).drop(
            "is_deleted", "table_version"
        )
