"""Groups near-duplicate documents by SimHash fingerprint, using a hierarchical index sorted in Gray code order.

Fingerprints are deduplicated first, so any number of exact duplicates costs a single entry. The distinct fingerprints
are partitioned into cells of bounded size such that any two within the distance threshold share a cell. Each cell
indexes its fingerprints, queries the index with all of them and returns a spanning forest of the matches. The forests
are then merged into connected components. No match is missed, and nothing is collected to the driver.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode_outer,
    least,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    when,
    xxhash64,
)

from matchform.llm.text import iter_text_slices
from matchform.operators.skew import salted_join, with_group_count_and_min
from matchform.sources.scratch import checkpointed, new_scratch_dir, materialize

SHINGLE_SEED = 42
FAN_OUT = 4
ROWS_PER_CELL = 2048
# The number of (query, node) pairs that a search expands at a time.
FRONTIER_PAIRS = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


class GrayCodeIndex:
    """A tree index over fingerprints sorted in Gray code order, where neighbours differ in few bits.

    Each node stores the bits common to all fingerprints in its subtree, excluding those stored by an ancestor. Every
    bit of a fingerprint therefore appears exactly once on its root-to-leaf path, and the mismatches along that path
    sum to the Hamming distance.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        gray_ranks = fingerprints.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            gray_ranks ^= gray_ranks >> shift
        self.fingerprints = fingerprints[np.argsort(gray_ranks)]

        # The masks and bit patterns of each level, from the leaves up to the root.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = self.fingerprints
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            parent_free_bits = (parent_and ^ parent_or).repeat(FAN_OUT)[: len(and_bits)]
            self.levels.append((~(and_bits ^ or_bits) & parent_free_bits, and_bits))
            and_bits, or_bits = parent_and, parent_or
        self.levels.append((~(and_bits ^ or_bits), and_bits))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all fingerprint pairs within Hamming distance ``max_distance``, in bounded batches."""
        size = len(self.fingerprints)
        stack = [
            (
                len(self.levels) - 1,
                np.arange(size),
                np.zeros(size, np.intp),
                np.zeros(size, np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            masks, patterns = self.levels[level]
            distances = distances + np.bitwise_count(
                (self.fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
            )
            # Only visit nodes that start before the query, so that each pair is found once.
            active = np.flatnonzero(
                (distances <= max_distance) & (nodes * FAN_OUT**level < queries)
            )
            if level == 0:
                yield queries[active], nodes[active]
                continue
            for start in range(0, len(active), FRONTIER_PAIRS):
                parents = active[start : start + FRONTIER_PAIRS]
                children = (nodes[parents, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                in_bounds = children < len(self.levels[level - 1][0])
                parents = parents.repeat(FAN_OUT)[in_bounds]
                stack.append(
                    (
                        level - 1,
                        queries[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )


def find_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the pairs within ``max_distance``, with at most one outgoing edge per fingerprint."""
    unique_fingerprints = np.unique(fingerprints)
    index = GrayCodeIndex(unique_fingerprints.view(np.uint64))
    node_ids = np.searchsorted(unique_fingerprints, index.fingerprints.view(np.int64))
    roots = np.arange(len(unique_fingerprints))
    for left, right in index.close_pairs(max_distance):
        left, right = node_ids[left], node_ids[right]
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
    return unique_fingerprints[non_roots], unique_fingerprints[roots[non_roots]]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return ``(node, other)`` edges that give a path between any distinct fingerprints within ``max_distance`` bits.

    A bucket holds the fingerprints that agree on the bits of a mask. If the remaining bits are split into
    ``max_distance + 1`` blocks, any matching pair agrees on at least one whole block (pigeonhole principle). A bucket
    can therefore be replaced by one sub-bucket per block without losing a pair. This split is applied once to all
    fingerprints, then repeated for any oversized bucket.
    """
    spark = fingerprints.sparkSession
    scratch_dir = new_scratch_dir(spark, "simhash-buckets")

    @arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        bits = np.left_shift(1, np.arange(64))
        refined_masks = [
            [
                mask | np.bitwise_or.reduce(block)
                for block in np.array_split(bits[bits & mask == 0], max_distance + 1)
            ]
            for mask in encoded.dictionary.to_numpy()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        nodes, roots = find_spanning_edges(cell["fingerprint"].to_numpy(), max_distance)
        return pa.table({"node": nodes, "other": roots})

    # If a bucket has at most max_distance free bits, all its members match and splitting would not separate them.
    is_oversized = (col("group_rows") > max_bucket_rows) & (
        64 - bit_count("mask") > max_distance
    )
    oversized = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    paths = []
    while not paths or not oversized.isEmpty():
        bucketed = oversized.select(
            "fingerprint", explode_outer(refine_masks("mask")).alias("mask")
        )
        bucketed = checkpointed(
            bucketed.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        )
        with_counts = with_group_count_and_min(
            bucketed, ["mask", "bits"], spread_by=["fingerprint"]
        )
        paths.append(f"{scratch_dir}/{len(paths)}")
        with_counts.filter(col("group_rows") > 1).write.parquet(paths[-1])
        oversized = spark.read.parquet(paths[-1]).filter(is_oversized)

    bucketed = spark.read.parquet(*paths).filter(~is_oversized)
    num_cells = max(
        math.ceil(bucketed.count() / ROWS_PER_CELL),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with_cells = bucketed.select(
        "fingerprint", pmod(xxhash64("mask", "bits"), lit(num_cells)).alias("cell")
    )
    return with_cells.groupBy("cell").applyInArrow(
        find_cell_edges, "node long, other long"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges with ``node > other`` until each ``node`` has a single edge, to the minimum of its component.

    The large-star step connects each node's larger neighbours to the minimum of its neighbourhood, and the small-star
    step does the same for its smaller neighbours. Alternating them converges in a logarithmic number of iterations,
    even on long chains.
    """
    spark = edges.sparkSession
    scratch_dir = new_scratch_dir(spark, "components")
    node = col("node")
    other = col("other")
    min_node = col("group_least")
    for iteration in itertools.count():
        edges.distinct().write.parquet(f"{scratch_dir}/{iteration}")
        edges = spark.read.parquet(f"{scratch_dir}/{iteration}")
        undirected = edges.unionByName(
            edges.select(other.alias("node"), node.alias("other"))
        )
        degrees = undirected.groupBy("node").agg(
            count("*").alias("links"), F.min(other).alias("other")
        )
        if degrees.filter((other < node) & (col("links") > 1)).isEmpty():
            return edges

        neighbours = with_group_count_and_min(
            undirected, ["node"], spread_by=["other"], least=least(node, other)
        )
        large_stars = neighbours.filter(other > node).select(
            other.alias("node"), min_node.alias("other")
        )
        with_min = with_group_count_and_min(
            checkpointed(large_stars), ["node"], spread_by=["other"], least=other
        )
        edges = with_min.select(
            when(other == min_node, node).otherwise(other).alias("node"),
            min_node.alias("other"),
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_rows: int = 50_000,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first``.

    Shingles are ``shingle_words`` consecutive words of the full text, split on ASCII whitespace, with A-Z lowercased.
    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and ``is_first`` flags that document. ``max_bucket_rows`` bounds the work
    per task and does not affect the result.

    A text with too few words forms a single shingle. A null or empty text has fingerprint 0 and is matched like any
    other. Rows that share an id are distinguished by ``text_hash``, and duplicate rows are preserved. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    return group_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance, max_bucket_rows
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint`` for every row, without shuffling the texts."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        texts = (
            text
            for _, text_slice in iter_text_slices(batch)
            for text in text_slice.to_pylist()
        )
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        fingerprint_batch("text").alias("fingerprint"),
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_rows: int = 50_000
) -> DataFrame:
    """Return the output of ``find_near_duplicate_groups`` for any subset of rows from ``compute_fingerprints``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct_fingerprints = checkpointed(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, max_bucket_rows)
    )
    with_roots = (
        distinct_fingerprints.join(
            components, col("fingerprint") == col("node"), "left"
        )
        .select("fingerprint", "first", coalesce("other", "fingerprint").alias("root"))
        .transform(checkpointed)
    )
    with_min = with_group_count_and_min(
        with_roots, ["root"], spread_by=["fingerprint"], least=col("first")
    )
    return salted_join(
        fingerprints,
        with_min.select("fingerprint", "group_least"),
        ["fingerprint"],
        ["doc_id"],
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("group_least.doc_id").alias("component_id"),
        (sort_key == col("group_least")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each group from ``find_near_duplicate_groups``, with all its columns."""
    return keep_group_representatives(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def keep_group_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document flagged ``is_first`` in ``groups``."""
    representatives = groups.filter(col("is_first"))
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    # Using plain, non-null columns as join keys lets the join and the deduplication share one shuffle.
    join_keys = ["id", "no_id", "text_hash"]
    id_cols = {"id": coalesce("doc_id", lit(0)), "no_id": col("doc_id").isNull()}
    matched_docs = keyed_docs.withColumns(id_cols).join(
        representatives.withColumns(id_cols), join_keys, "left_semi"
    )
    return matched_docs.dropDuplicates(join_keys).select("row.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
