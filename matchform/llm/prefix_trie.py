"""Builds a trie of shared conversation prefixes and computes the deduplication savings for each subtree.

1. Encode each conversation as a path: the ordered digests of its turns. No text is shuffled.
2. Range-partition and sort the paths into bounded-size shards. Ties are broken by id, so even a million duplicates of
   one conversation are spread across many shards.
3. In each shard, dictionary-encode the turns and insert the paths into a ternary search tree, medians first to keep it
   balanced. A single iterative traversal aggregates conversation counts, leaf counts and savings.
4. Merge boundary nodes, which span multiple shards. Only the last shard containing such a node counts it as a child
   and as a leaf, so its partial aggregates can be summed.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lead,
    lit,
    regexp_count,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.operators.skew import salted_join
from matchform.sources.scratch import checkpointed, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16

# Sentinel overlap depth for a side with no adjacent shard, where not even the root is a boundary node.
NO_NEIGHBOUR = -1

NODE_KEY = ["conv_id", "depth"]
AGGREGATE_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SHARD_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ending array<long>, boundary binary, parent_boundary binary"
)


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``endings``, which maps each conversation to its terminal node.

    A node is keyed by the minimum ``conv_id`` sharing its prefix and by its ``depth``, so its last turn is turn number
    ``depth`` of that conversation. Each ``endings`` row holds a node key and ascending conversation ids in ``ending``.
    A node where many conversations end can have multiple rows, with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


class Conversation(NamedTuple):
    """A conversation's id, path and per-turn word counts."""

    conv_id: int
    path: bytes
    words: list[int]


class TernarySearchTree:
    """A ternary search tree over integer sequences. Each node represents one prefix; node 0 is the empty prefix.

    The children of a prefix form a binary search tree of ``lower`` and ``higher`` links below its ``equal`` link.
    """

    def __init__(self) -> None:
        self.symbol = [-1]
        self.lower = [0]
        self.equal = [0]
        self.higher = [0]

    def insert(self, sequence: Iterable[int]) -> list[int]:
        """Insert a sequence and return the node for each of its prefixes, starting with the root."""
        symbols = self.symbol
        lower = self.lower
        equal = self.equal
        higher = self.higher
        nodes = [0]
        for symbol in sequence:
            links, prev_node = equal, nodes[-1]
            while (node := links[prev_node]) and symbols[node] != symbol:
                links = lower if symbol < symbols[node] else higher
                prev_node = node
            if not node:
                node = links[prev_node] = len(symbols)
                symbols.append(symbol)
                lower.append(0)
                equal.append(0)
                higher.append(0)
            nodes.append(node)
        return nodes

    def prefixes(self) -> Iterator[tuple[int, int]]:
        """Yield each non-root node with its trie parent (the prefix one symbol shorter), parents before children."""
        stack = [(self.equal[0], 0)]
        while stack:
            node, parent = stack.pop()
            if node:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.lower[node], parent),
                    (self.equal[node], node),
                ]


def iter_median_order(count: int) -> Iterator[int]:
    """Yield the indices in ``range(count)``, starting with the median and recursing into each half."""
    stack = [(0, count)]
    while stack:
        start, stop = stack.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            stack += [(middle + 1, stop), (start, middle)]


def count_shared_turns(left: bytes, right: bytes) -> int:
    """Return the length, in turns, of the longest common prefix of two paths."""
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(
        np.frombuffer(left, np.uint8, length) != np.frombuffer(right, np.uint8, length)
    )
    return int(mismatches[0] if len(mismatches) else length) // DIGEST_BYTES


def compute_prefix_digests(
    path: bytes, nodes: list[int], max_depth: int
) -> dict[int, bytes]:
    """Map each node on a path, up to ``max_depth``, to a prefix digest that identifies it across shards."""
    hasher = hashlib.blake2b(digest_size=DIGEST_BYTES)
    digests = {}
    for depth in range(max_depth + 1):
        digests[nodes[depth]] = hasher.digest()
        hasher.update(path[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES])
    return digests


def build_shard_nodes(
    shard: list[Conversation], prev_overlap: int, next_overlap: int
) -> dict[str, list]:
    """Build the ``SHARD_NODE_SCHEMA`` columns for a sorted shard, given its prefix overlap with the adjacent shards."""
    path_groups = [
        list(group)
        for _, group in itertools.groupby(shard, lambda conversation: conversation.path)
    ]
    digests = np.frombuffer(
        b"".join(group[0].path for group in path_groups), f"S{DIGEST_BYTES}"
    )
    turn_ids = np.unique(digests, return_inverse=True)[1].tolist()
    offsets = [0, *itertools.accumulate(len(group[0].words) for group in path_groups)]

    tree = TernarySearchTree()
    node_paths = [None] * len(path_groups)
    for i in iter_median_order(len(path_groups)):
        node_paths[i] = tree.insert(turn_ids[offsets[i] : offsets[i + 1]])

    n_nodes = len(tree.symbol)
    depth, n_words, n_convs, n_children, n_leaves, saved_tokens = (
        [0] * n_nodes for _ in range(6)
    )
    min_conv_ids = [float("inf")] * n_nodes
    ending_ids = [None] * n_nodes
    for node_path, group in zip(node_paths, path_groups):
        for node, word_count in zip(node_path[1:], group[0].words):
            n_words[node] = word_count
        terminal_node = node_path[-1]
        ending_ids[terminal_node] = [conversation.conv_id for conversation in group]
        n_convs[terminal_node], min_conv_ids[terminal_node] = (
            len(group),
            group[0].conv_id,
        )

    shared_with_next = compute_prefix_digests(
        shard[-1].path, node_paths[-1], next_overlap
    )
    boundary_digests = (
        compute_prefix_digests(shard[0].path, node_paths[0], prev_overlap)
        | shared_with_next
    )
    parents, preorder = [None] * n_nodes, [0]
    for node, parent in tree.prefixes():
        parents[node], depth[node] = parent, depth[parent] + 1
        preorder.append(node)
    for node in reversed(preorder):
        owns_node = node not in shared_with_next
        n_leaves[node] += owns_node and not tree.equal[node]
        saved_tokens[node] += (n_convs[node] - owns_node) * n_words[node]
        if (parent := parents[node]) is not None:
            min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += owns_node
            n_leaves[parent] += n_leaves[node]
            saved_tokens[parent] += saved_tokens[node]
    return {
        "conv_id": min_conv_ids,
        "depth": depth,
        "parent_conv_id": [None, *(min_conv_ids[parent] for parent in parents[1:])],
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved_tokens,
        "ending": ending_ids,
        "boundary": [boundary_digests.get(node) for node in range(n_nodes)],
        "parent_boundary": [boundary_digests.get(parent) for parent in parents],
    }


def build_conversation_paths(
    turns_df: DataFrame, extra_ids_df: DataFrame | None
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``path`` and per-turn word counts in ``words``."""
    role, text = (coalesce(col(name), lit("")) for name in ["role", "text"])
    digest = sha2(concat_ws(":", F.length(role), role, text), 256).substr(
        1, 2 * DIGEST_BYTES
    )
    step = struct(
        "turn",
        unhex(digest).alias("digest"),
        regexp_count(text, lit(WORD_PATTERN)).alias("words"),
    )
    steps_df = turns_df.select(col("conv_id").cast("long"), step.alias("step"))
    if extra_ids_df is not None:
        steps_df = steps_df.unionByName(
            extra_ids_df.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    grouped_df = (
        steps_df.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    path = unhex(
        array_join(transform("steps.digest", lambda digest: F.hex(digest)), "")
    )
    return grouped_df.select(
        "conv_id", path.alias("path"), col("steps.words").alias("words")
    )


def compute_boundary_overlaps(ranges_df: DataFrame) -> dict[int, tuple[int, int]]:
    """Map each range to its common prefix lengths with the previous and next ranges. Collects one row per range."""

    @arrow_udf("int")
    def count_overlap(left_paths: pa.Array, right_paths: pa.Array) -> pa.Array:
        pairs = zip(left_paths.to_pylist(), right_paths.to_pylist())
        return pa.array(
            [
                NO_NEIGHBOUR if None in pair else count_shared_turns(*pair)
                for pair in pairs
            ],
            pa.int32(),
        )

    bounds_df = ranges_df.groupBy("range_id").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    bounds_df = bounds_df.withColumn(
        "next", lead("first").over(Window.orderBy("range_id"))
    )
    next_overlaps = sorted(
        bounds_df.select("range_id", count_overlap("last", "next")).collect()
    )
    prev_overlaps = [NO_NEIGHBOUR, *(depth for _, depth in next_overlaps)]
    return {
        range_id: (prev_overlaps[i], depth)
        for i, (range_id, depth) in enumerate(next_overlaps)
    }


def build_prefix_trie(
    turns_df: DataFrame,
    extra_ids_df: DataFrame | None = None,
    shard_turns: int = 200_000,
) -> PrefixTrie:
    """Build a prefix trie from ``turns_df``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct conversation prefix is a node, with the empty prefix at depth 0. ``nodes`` has ``conv_id``, ``depth``,
    ``parent_conv_id``, ``n_convs`` (conversations with that prefix), ``n_children``, ``n_leaves`` (leaves in the
    subtree) and ``saved_tokens`` (words saved by storing each turn of the subtree only once). Ids in ``extra_ids_df``
    also count as conversations, even if they have no turns. ``shard_turns`` limits task memory and never affects the
    result; a task still needs enough memory for the digests of the longest conversation.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. They are compared by a 128-bit digest of the
    role and full text, treating nulls as empty strings. Duplicate rows count as separate turns, rows with a null
    ``conv_id`` are dropped, and other columns are ignored. With no conversations there are no nodes, not even a root.
    """
    if shard_turns < 1:
        raise ValueError("shard_turns must be positive")
    paths_df = build_conversation_paths(turns_df, extra_ids_df).repartitionByRange(
        "path", "conv_id"
    )
    # Range bounds are sampled, so checkpoint to fix the partitioning before computing boundary overlaps.
    ranges_df = checkpointed(
        paths_df.sortWithinPartitions("path", "conv_id").withColumn(
            "range_id", spark_partition_id()
        )
    )
    overlaps = compute_boundary_overlaps(ranges_df)
    schema = to_arrow_schema(StructType.fromDDL(SHARD_NODE_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, shard_size = [], 0
        for batch in batches:
            for range_id, *fields in zip(
                *(
                    batch[name].to_pylist()
                    for name in ["range_id", *Conversation._fields]
                )
            ):
                conversation = Conversation(*fields)
                if not shard:
                    prev_overlap, next_range_overlap = overlaps[range_id]
                elif shard_size >= shard_turns:
                    next_overlap = count_shared_turns(shard[-1].path, conversation.path)
                    yield pa.record_batch(
                        build_shard_nodes(shard, prev_overlap, next_overlap), schema
                    )
                    shard = []
                    shard_size = 0
                    prev_overlap = next_overlap
                shard.append(conversation)
                shard_size += len(conversation.words) + 1
        if shard:
            yield pa.record_batch(
                build_shard_nodes(shard, prev_overlap, next_range_overlap), schema
            )

    partials_df = materialize(
        ranges_df.mapInArrow(build_shards, SHARD_NODE_SCHEMA), "trie-shards"
    )
    is_boundary = col("boundary").isNotNull()
    agg_exprs = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in AGGREGATE_COLUMNS),
    ]
    merged_df = materialize(
        partials_df.where(is_boundary)
        .groupBy("boundary", "parent_boundary", "depth")
        .agg(*agg_exprs),
        "trie-edges",
    )

    def with_merged_id(df: DataFrame, join_key: str, id_column: str) -> DataFrame:
        """Where ``join_key`` references a boundary node, set ``id_column`` to that node's minimum ``conv_id``."""
        lookup_df = merged_df.select(
            col("boundary").alias(join_key), col("conv_id").alias("merged_id")
        )
        resolved_df = salted_join(
            df.where(col(join_key).isNotNull()),
            lookup_df,
            [join_key],
            spread_by=NODE_KEY,
        )
        resolved_df = resolved_df.withColumn(id_column, col("merged_id")).drop(
            "merged_id"
        )
        return df.where(col(join_key).isNull()).unionByName(resolved_df)

    nodes_df = partials_df.where(~is_boundary).unionByName(
        merged_df, allowMissingColumns=True
    )
    return PrefixTrie(
        with_merged_id(nodes_df, "parent_boundary", "parent_conv_id").select(
            *NODE_KEY, "parent_conv_id", *AGGREGATE_COLUMNS
        ),
        with_merged_id(
            partials_df.where(col("ending").isNotNull()), "boundary", "conv_id"
        ).select(*NODE_KEY, "ending"),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the comma-separated decimal ids ending at each node.

    Partial SHA-256 hashes cannot be merged, so all of a node's id rows are streamed through one task, one at a time.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )

        def iter_digests() -> Iterator[tuple[int, int, str]]:
            for node_key, node_rows in itertools.groupby(rows, lambda row: row[:2]):
                hasher = hashlib.sha256(next(node_rows)[2].encode())
                for _, _, ids in node_rows:
                    hasher.update(f",{ids}".encode())
                yield *node_key, hasher.hexdigest()

        results = iter_digests()
        while chunk := list(itertools.islice(results, 10_000)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), [*NODE_KEY, "ends_sha256"]
            )

    sorted_df = trie.endings.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, col("ending")[0]
    )
    ids_df = sorted_df.select(
        *NODE_KEY, array_join(col("ending").cast("array<string>"), ",")
    )
    digests_df = ids_df.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests_df, NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def shared_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the words saved by deduplication."""
    return with_ending_digests(
        build_prefix_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )
