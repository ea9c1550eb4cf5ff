"""Product quantisation of vectors to one byte per subvector, trained on all rows with k-means (Lloyd's algorithm).

Subvectors are stored in a table bucketed by cluster key: the subvector position, its nearest centroid (codebook entry),
and a salt that spreads skewed clusters across buckets. Each iteration computes partial sums per cluster key without a
shuffle and combines them into new centroids. Subvectors are then reassigned within their partitions, and only those
whose centroid changed are shuffled.

All arithmetic is on integers, so the codes do not depend on row order or partitioning.
"""

import hashlib
import logging
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    count_if,
    forall,
    lit,
    lower,
    pmod,
    posexplode,
    size,
    struct,
)

from matchform.operators.skew import salted_join
from matchform.sources.scratch import (
    new_scratch_dir,
    release_scratch,
    scratch_scope,
    materialize,
)

logger = logging.getLogger(__name__)

CLUSTER_KEY = ["position", "entry", "salt"]
SUBVECTORS_PER_BATCH = 4096


class Codebooks(NamedTuple):
    """Centroids (``entries``) indexed by position, entry and component, for vectors scaled by ``scale`` and floored.

    ``migrations`` holds the number of subvectors shuffled in each iteration. The first iteration shuffles all of them.
    """

    entries: np.ndarray
    scale: int
    migrations: tuple[int, ...] = ()

    def sha256(self) -> str:
        """Return the SHA-256 digest of all centroid components, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite values."""
    return vector.isNotNull() & forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )


def to_integer_subvectors(
    vectors: pa.Array, scale: int, parts: int, subvector_dim: int
) -> np.ndarray:
    """Scale vectors to an integer array indexed by row, position and component. Short vectors are zero-padded."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"A vector has {lengths.max()} components, but the codebooks are for {parts * subvector_dim}"
        )
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if (2 * np.abs(scaled).max(initial=0)) ** 2 * parts * subvector_dim >= 2.0**63:
        raise ValueError(
            f"At a scale of {scale}, the squared distances of these vectors exceed 64 bits"
        )
    padded = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    padded[np.arange(parts * subvector_dim) < lengths[:, None]] = scaled
    return padded.reshape(len(vectors), parts, subvector_dim)


def find_nearest_centroids(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the index of each subvector's nearest centroid, breaking ties by lowest index."""
    # Floating-point products are many times faster, and exact while every sum stays below 2 ** 53.
    max_abs = int(
        max(np.abs(subvectors).max(initial=0), np.abs(codebook).max(initial=0))
    )
    dtype = np.float64 if 3 * max_abs**2 * codebook.shape[1] < 2**53 else np.int64
    scaled_centroids = -2 * codebook.T.astype(dtype)
    squared_norms = (codebook**2).sum(axis=1).astype(dtype)
    centroid_ids = np.empty(len(subvectors), np.int32)
    for start in range(0, len(subvectors), SUBVECTORS_PER_BATCH):
        batch_slice = slice(start, start + SUBVECTORS_PER_BATCH)
        distances = subvectors[batch_slice].astype(dtype) @ scaled_centroids
        distances += squared_norms
        centroid_ids[batch_slice] = distances.argmin(axis=1)
    return centroid_ids


def init_assignments(
    vectors: DataFrame, codebooks: Codebooks, n_salts: int
) -> DataFrame:
    """Return one row per subvector (``part``), with its initial cluster key and ``migrates`` set to true."""
    entries = codebooks.entries
    scale = codebooks.scale
    parts, _, subvector_dim = entries.shape

    def split_and_assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_subvectors = to_integer_subvectors(
                batch["embedding"], scale, parts, subvector_dim
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * subvector_dim
            for position, codebook in enumerate(entries):
                subvectors = all_subvectors[:, position]
                key_arrays = [
                    np.full(len(batch), position, np.int32),
                    find_nearest_centroids(subvectors, codebook),
                    batch["salt"],
                ]
                subvector_array = pa.ListArray.from_arrays(
                    offsets, subvectors.astype(np.int32).ravel()
                )
                yield pa.record_batch(
                    [*key_arrays, subvector_array], [*CLUSTER_KEY, "part"]
                )

    salted = vectors.select(
        "embedding", pmod(F.hash("vec_id", "embedding"), lit(n_salts)).alias("salt")
    )
    assignments = salted.mapInArrow(
        split_and_assign, "position int, entry int, salt int, part array<int>"
    )
    return assignments.withColumn("migrates", lit(True))


def reassign_clusters(assignments: DataFrame, entries: np.ndarray) -> DataFrame:
    """Set ``entry`` to each subvector's nearest centroid and flag changed assignments in ``migrates``."""

    @arrow_udf("int")
    def assign_centroids(positions: pa.Array, parts: pa.Array) -> pa.Array:
        positions = positions.to_numpy()
        subvectors = parts.flatten().to_numpy().reshape(len(parts), -1)
        centroid_ids = np.empty(len(parts), np.int32)
        for position, codebook in enumerate(entries):
            centroid_ids[positions == position] = find_nearest_centroids(
                subvectors[positions == position], codebook
            )
        return pa.array(centroid_ids)

    reassigned = assignments.withColumn("nearest", assign_centroids("position", "part"))
    has_changed = col("nearest") != col("entry")
    return reassigned.select(
        "position",
        col("nearest").alias("entry"),
        "salt",
        "part",
        has_changed.alias("migrates"),
    )


def compute_cluster_sums(assignments: DataFrame) -> DataFrame:
    """Compute the sum, row count and reassigned count per cluster key and component. Bucketing avoids a shuffle."""
    components = assignments.select(
        *CLUSTER_KEY, "migrates", posexplode("part").alias("component", "value")
    )
    count_aggs = [count("*").alias("members"), count_if("migrates").alias("arrivals")]
    return components.groupBy(*CLUSTER_KEY, "component").agg(
        F.sum("value").alias("total"), *count_aggs
    )


def update_codebooks(codebooks: Codebooks, assignments: DataFrame) -> Codebooks:
    """Set each non-empty cluster's centroid to its floored mean. Collects one row per centroid component."""
    sums = (
        compute_cluster_sums(assignments)
        .groupBy("position", "entry", "component")
        .sum("total", "members", "arrivals")
        .toArrow()
    )
    *indices, totals, counts, reassigned_counts = (
        column.to_numpy() for column in sums.columns
    )
    entries = codebooks.entries.copy()
    entries[tuple(indices)] = totals // counts
    return Codebooks(
        entries,
        codebooks.scale,
        (*codebooks.migrations, int(reassigned_counts.sum()) // entries.shape[2]),
    )


def repartition_by_cluster(assignments: DataFrame, n_buckets: int) -> DataFrame:
    """Partition subvectors by cluster key, shuffling only reassigned rows with the same hash as the table buckets."""
    has_changed = col("migrates")
    return assignments.filter(~has_changed).unionByName(
        assignments.filter(has_changed).repartition(n_buckets, *CLUSTER_KEY)
    )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train a codebook for each of ``parts`` equal, contiguous subvectors of ``embedding``, using all valid rows.

    Centroids are initialised from the ``entries`` rows with the smallest ``vec_id``, with nulls last and ties broken by
    vector. Fewer rows give fewer centroids, and empty input gives none. Each iteration assigns every subvector to its
    nearest centroid, breaking ties by lowest index, and sets each non-empty cluster's centroid to its mean.

    Vectors that are null or contain a null, NaN or infinite component are skipped. Rows are not deduplicated. Vectors
    are zero-padded to the maximum length, rounded up to a multiple of ``parts``. If squared distances would overflow
    64 bits, an error is raised; use a smaller ``scale`` in that case.
    """
    if parts < 1 or not 1 <= entries <= 256 or rounds < 0 or scale < 1:
        raise ValueError(
            "parts and scale must be positive, entries from 1 to 256, and rounds not negative"
        )
    spark = vectors.sparkSession
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        is_valid_vector(col("embedding"))
    )
    subvector_dim = math.ceil(
        (valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1) / parts
    )
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    seeds = to_integer_subvectors(
        seeds["embedding"].combine_chunks(), scale, parts, subvector_dim
    )
    codebooks = Codebooks(seeds.transpose(1, 0, 2).copy(), scale)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    with scratch_scope(spark), ExitStack() as table_cleanup:
        assignments = prev_path = None
        for _ in range(rounds if len(seeds) else 0):
            table_name, path = f"members_{uuid.uuid4().hex}", new_scratch_dir(
                spark, "members"
            )
            with ExitStack() as cache_cleanup:
                if assignments is None:
                    new_assignments = init_assignments(
                        valid_vectors, codebooks, n_buckets
                    )
                else:
                    # Persist because both sides of the union read this. Lost partitions are recomputed from the table.
                    new_assignments = reassign_clusters(
                        assignments, codebooks.entries
                    ).persist(StorageLevel.DISK_ONLY)
                    cache_cleanup.callback(new_assignments.unpersist)
                repartition_by_cluster(new_assignments, n_buckets).write.bucketBy(
                    n_buckets, *CLUSTER_KEY
                ).saveAsTable(table_name, "parquet", path=path)
            table_cleanup.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
            if prev_path:
                release_scratch(spark, prev_path)
            assignments, prev_path = spark.table(table_name), path
            codebooks = update_codebooks(codebooks, assignments)
    logger.info("Parts shuffled in each round: %s", codebooks.migrations)
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (squared reconstruction error) to each valid row.

    The error is in the codebooks' integer units. Rows whose ``embedding`` is null or contains a null, NaN or infinite
    component are dropped. Duplicate rows and null ids are preserved, and empty input gives empty output. Existing
    ``code`` and ``error`` columns are overwritten; all other columns pass through.
    """
    entries = codebooks.entries
    scale = codebooks.scale
    parts, _, subvector_dim = entries.shape

    @arrow_udf("code binary, error long")
    def encode(batch: pa.Array) -> pa.Array:
        subvectors = to_integer_subvectors(batch, scale, parts, subvector_dim)
        codes = np.column_stack(
            [
                find_nearest_centroids(subvectors[:, position], entries[position])
                for position in range(parts)
            ]
        )
        errors = ((subvectors - entries[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
        packed = pa.Array.from_buffers(
            pa.binary(parts), len(batch), [None, pa.py_buffer(codes.astype(np.uint8))]
        )
        return pa.StructArray.from_arrays(
            [packed.cast(pa.binary()), pa.array(errors)], ["code", "error"]
        )

    encoded = encode("embedding")
    return vectors.filter(is_valid_vector(col("embedding"))).withColumns(
        {"code": encoded.code, "error": encoded.error}
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid embedding as a four-byte hex code, with its reconstruction error and its label's total error."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = with_codes(vectors, codebooks).select(
        "vec_id", "code", "error", struct("label").alias("group")
    )
    encoded = materialize(encoded, "vector-codes")
    label_errors = materialize(
        encoded.groupBy("group").agg(F.sum("error").alias("label_error")),
        "label-errors",
    )
    return salted_join(encoded, label_errors, ["group"], spread_by=["vec_id"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
