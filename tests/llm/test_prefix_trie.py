"""Test the prefix trie against a reference dictionary of all prefixes. The chat turns here are synthetic."""

import math
import random

import pytest

from matchform.llm.prefix_trie import (
    TernarySearchTree,
    build_prefix_trie,
    iter_median_order,
    shared_conversation_prefixes,
    with_ending_digests,
)
from tests.llm.corpus import sorted_rows, reference_trie, generate_text

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def test_median_insertion_keeps_tree_balanced():
    tree = TernarySearchTree()
    for key in iter_median_order(1000):
        tree.insert([key])
    level, height = [tree.equal[0]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert len(tree.symbol) == 1001 and height == math.ceil(math.log2(1001))


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello there")
    answer = ("assistant", "how can I help")
    other_answer = ("assistant", "hi")
    trie = build_prefix_trie(
        make_turns(
            spark,
            {
                7: [hello, answer],
                3: [hello, answer],
                5: [hello],
                9: [hello, other_answer],
            },
        )
    )
    assert sorted(map(tuple, trie.nodes.collect())) == [
        (3, 0, None, 4, 1, 2, 10),
        (3, 1, 3, 4, 2, 2, 10),
        (3, 2, 3, 2, 0, 1, 4),
        (9, 2, 3, 1, 0, 1, 0),
    ]
    endings = sorted(
        (conv_id, row.conv_id, row.depth)
        for row in trie.endings.collect()
        for conv_id in row.ending
    )
    assert endings == [(3, 3, 2), (5, 3, 1), (7, 3, 2), (9, 9, 2)]


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_trie_matches_reference_for_any_shard_size(spark, request, shard_turns):
    for setting, value in {
        "adaptive.coalescePartitions.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
    }.items():
        spark.conf.set(f"spark.sql.{setting}", value)
        request.addfinalizer(
            lambda setting=setting: spark.conf.unset(f"spark.sql.{setting}")
        )
    rng = random.Random(shard_turns)
    choices = [("user", "a"), ("user", "b c"), ("assistant", "b c"), ("", "")]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randint(0, 6))
        for conv_id in rng.sample(range(-99, 999), 400)
    }
    conversations |= {conv_id: choices[:2] for conv_id in range(2000, 2200)}
    conv_ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(make_turns(spark, conversations), conv_ids, shard_turns)
    assert sorted_rows(with_ending_digests(trie).collect()) == reference_trie(
        conversations
    )
    assert max(len(row.ending) for row in trie.endings.collect()) < 200


def test_sample_conversations_match_reference_trie(spark, larger_sample_dir):
    conversations = {}
    for row in sorted(
        spark.read.parquet(f"{larger_sample_dir}/conversations.parquet").collect()
    ):
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    assert sorted_rows(
        shared_conversation_prefixes(spark, larger_sample_dir).collect()
    ) == reference_trie(conversations)


def test_edge_case_rows_match_reference_trie(spark):
    long_text = generate_text(0, 100_000)
    long_conversation = [("user", str(i)) for i in range(1500)]
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "a", "b"),
        (3, 0, "a", "b"),
        (4, 0, "a:", "b"),
        (5, 0, "a", ":b"),
        (None, 0, "user", "lost"),
    ]
    rows += [(6, i, *turn) for i, turn in enumerate(long_conversation)]
    extra_columns = {
        name: "string" for name in ["path", "words", "step", "depth", "range_id"]
    }
    schema = ", ".join(
        [TURN_SCHEMA, *(f"{name} {dtype}" for name, dtype in extra_columns.items())]
    )
    trie = build_prefix_trie(
        spark.createDataFrame([(*row, *extra_columns) for row in rows], schema),
        shard_turns=3,
    )
    shared_turns = [("", ""), ("user", long_text)]
    expected = {
        1: shared_turns,
        2: shared_turns,
        3: [("a", "b")] * 2,
        4: [("a:", "b")],
        5: [("a", ":b")],
        6: long_conversation,
    }
    assert sorted_rows(with_ending_digests(trie).collect()) == reference_trie(expected)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 0, "user", "y"),
        (2, 0, "user", "x"),
    ]
    nodes = build_prefix_trie(spark.createDataFrame(rows, TURN_SCHEMA)).nodes
    assert sorted(nodes.select("depth", "n_convs").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert (
        with_ending_digests(
            build_prefix_trie(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )
