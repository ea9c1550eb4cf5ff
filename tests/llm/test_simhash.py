"""Test SimHash near-duplicate groups against a brute-force pairwise comparison of fingerprints."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from matchform.llm.simhash import (
    GrayCodeIndex,
    connected_components,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_components,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    columns = zip(
        *(f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(column)] for column in columns),
        2,
    )


def reference_connected_components(fingerprints):
    """Map each key to the smallest key in its component, connecting fingerprints within Hamming distance 3."""
    components = {key: {key} for key in fingerprints}
    for (key, bits), (other_key, other_bits) in itertools.combinations(
        fingerprints.items(), 2
    ):
        if ((bits ^ other_bits) % 2**64).bit_count() <= 3:
            merged = components[key] | components[other_key]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def make_fingerprint_clusters(seed):
    """Generate clusters of unsigned fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 3, 7])
def test_index_finds_each_pair_within_max_distance_once(max_distance):
    index = GrayCodeIndex(make_fingerprint_clusters(max_distance))
    values = index.fingerprints.tolist()
    actual = [
        pair
        for left, right in index.close_pairs(max_distance)
        for pair in zip(right.tolist(), left.tolist())
    ]
    pairs = itertools.combinations(range(len(values)), 2)
    assert sorted(actual) == [
        (i, j) for i, j in pairs if (values[i] ^ values[j]).bit_count() <= max_distance
    ]


def test_index_is_in_gray_code_order():
    assert GrayCodeIndex(np.arange(8, dtype=np.uint64)).fingerprints.tolist() == [
        0,
        1,
        3,
        2,
        6,
        7,
        5,
        4,
    ]


def test_splitting_oversized_buckets_preserves_components(spark):
    values = make_fingerprint_clusters(1).view(np.int64).tolist()
    edges = find_hamming_edges(
        spark.createDataFrame(zip(values), "fingerprint long"),
        max_distance=3,
        max_bucket_rows=12,
    )
    roots = reference_connected_components(dict(zip(values, values)))
    assert sorted(connected_components(edges).collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_long_chain_resolves_to_single_root(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, other long",
    )
    assert sorted(connected_components(edges).collect()) == [
        (node, 0) for node in range(1, 60)
    ]


def test_sample_corpus_with_near_duplicate_chain_matches_brute_force(
    spark, sample_dir, tmp_path
):
    texts = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    texts += [generate_text(0, n_words) for n_words in range(400, 500, 2)]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(reference_fingerprint, texts)))
    roots = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert sorted(near_duplicate_components(spark, str(tmp_path)).collect()) == sorted(
        expected
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    groups = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(groups) == sorted_rows(
        (doc_id, bits, doc_id if bits else 1) for doc_id, bits in fingerprints
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [EDGE_CASE_ROWS[i] for i in [0, 3, 4, 6, 7, 8, 10, 11]]
    assert sorted_rows(deduplicated.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_deduplication_shuffles_text_once_and_distinguishes_zero_from_null_id(
    spark, tmp_path
):
    rows = [
        (0, generate_text(0, 50)),
        (None, generate_text(0, 50)),
        (None, generate_text(1, 50)),
        (None, generate_text(1, 50)),
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/docs"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deduplicated = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
        plan_above_text_scan = (
            deduplicated._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("FileScan")[0]
        )
        assert plan_above_text_scan.count("Exchange") == 1
        assert sorted_rows(deduplicated.collect()) == sorted_rows([rows[0], rows[2]])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
