"""Tests for product quantisation against an in-memory implementation of k-means (Lloyd's algorithm)."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from matchform.llm.vector_codes import (
    CLUSTER_KEY,
    compressed_vectors,
    find_nearest_centroids,
    compute_cluster_sums,
    reassign_clusters,
    repartition_by_cluster,
    train_codebooks,
    with_codes,
)
from tests.llm.corpus import sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_kmeans(vectors, parts=4, entries=256, rounds=4):
    """Return the codes, errors, codebooks and per-iteration reassignment counts for vectors sorted by ID."""
    subvectors = (
        np.floor(np.array(vectors, np.float32).astype(float) * 1024)
        .astype(int)
        .reshape(len(vectors), parts, -1)
    )
    centroids, codes, reassignments = (
        subvectors[:entries].transpose(1, 0, 2).copy(),
        -1,
        [],
    )
    for iteration in range(rounds + 1):
        distances = ((subvectors[:, :, None] - centroids) ** 2).sum(axis=3)
        previous_codes, codes = codes, distances.argmin(axis=2)
        if iteration == rounds:
            errors = distances.min(axis=2).sum(axis=1).tolist()
            return (
                [bytes(code) for code in codes.tolist()],
                errors,
                centroids,
                reassignments,
            )
        reassignments.append((codes != previous_codes).sum())
        for subspace in range(parts):
            for cluster in set(codes[:, subspace]):
                members = subvectors[codes[:, subspace] == cluster, subspace]
                centroids[subspace, cluster] = members.sum(axis=0) // len(members)


def expected_report(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    codes, errors, centroids, _ = reference_kmeans([row[1] for row in rows])
    digest = hashlib.sha256(",".join(map(str, centroids.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    encoded = zip(rows, codes, errors)
    return sorted_rows(
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in encoded
    )


def test_sample_embedding_codes_match_reference_kmeans(spark, larger_sample_dir):
    rows = (
        spark.read.schema(VECTOR_SCHEMA)
        .parquet(f"{larger_sample_dir}/embeddings.parquet")
        .collect()
    )
    assert sorted_rows(
        compressed_vectors(spark, larger_sample_dir).collect()
    ) == expected_report(rows)


def test_only_reassigned_subvectors_migrate_even_with_skewed_input(spark):
    rng = random.Random(0)
    vectors = [[rng.gauss(0, 0.01) for _ in range(6)] for _ in range(600)] + [
        [0.5] * 6
    ] * 300
    df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    codebooks = train_codebooks(df, parts=3, entries=9, rounds=3)
    codes, errors, centroids, reassignments = reference_kmeans(
        vectors, parts=3, entries=9, rounds=3
    )
    assert (codebooks.entries == centroids).all()
    assert (
        list(codebooks.migrations) == reassignments
        and reassignments[0] == 2700 > 3 * reassignments[2] > 0
    )
    encoded = with_codes(df, codebooks).select("vec_id", "code", "error")
    assert sorted(encoded.collect()) == list(zip(range(900), codes, errors))
    assert codebooks.decode(codes[-1]) == pytest.approx(vectors[-1])
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("members_")
    ]


def test_bucketed_members_are_summed_and_retained_without_shuffle(spark, tmp_path):
    rows = [(0, i % 3, i % 5, [i, 1], True) for i in range(60)]
    members = spark.createDataFrame(
        rows, "position int, entry int, salt int, part array<int>, migrates boolean"
    )
    members.write.bucketBy(4, *CLUSTER_KEY).saveAsTable(
        "resident_members", "parquet", path=str(tmp_path / "members")
    )
    members = spark.table("resident_members")
    next_members = repartition_by_cluster(
        reassign_clusters(members, np.array([[[0, 1], [30, 1], [60, 1]]])), 4
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in [compute_cluster_sums(members), next_members]
    ]
    assert [plan.count("Exchange") for plan in plans] == [0, 1]
    spark.sql("DROP TABLE resident_members")


def test_large_components_are_compared_exactly():
    codebook = np.array([[2**29 + 1, 0], [2**29, 0], [2**29, 0]])
    assert find_nearest_centroids(
        np.array([[2**29, 0], [2**29 + 1, 0]]), codebook
    ).tolist() == [1, 0]


def test_handles_edge_case_rows(spark, tmp_path):
    valid_rows = [
        (5, [0.5, -0.001, 0.25, 1.0], None),
        (5, [0.25, 0.0, 0.0, 1.0], 1),
        (None, [-0.3, 0.1, 0.1, 0.1], None),
    ]
    valid_rows += [(2, [0.1, 0.2, 0.3, 0.4], 1)] * 2
    invalid_rows = [
        (0, None, 1),
        *(
            (1, [0.0, value, 0.0, 0.0], 1)
            for value in [None, math.nan, math.inf, -math.inf]
        ),
    ]
    df = spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA)
    df = df.withColumns(
        {name: lit("extra") for name in ["code", "error", "salt", "part", "group"]}
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted_rows(
        compressed_vectors(spark, str(tmp_path)).collect()
    ) == expected_report(valid_rows)
    encoded = with_codes(df, train_codebooks(df, rounds=0))
    assert encoded.select("salt", "error").distinct().collect() == [("extra", 0)]


def test_short_and_empty_vectors_are_zero_padded(spark):
    vectors = [[], [0.5], [0.25] * 4999]
    df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    codebooks = train_codebooks(df, entries=2, rounds=1)
    codes, errors, centroids, _ = reference_kmeans(
        [vector + [0] * (5000 - len(vector)) for vector in vectors], 4, 2, 1
    )
    assert (codebooks.entries == centroids).all()
    encoded = with_codes(df, codebooks).select("vec_id", "code", "error")
    assert sorted(encoded.collect()) == list(zip(range(3), codes, errors))


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert compressed_vectors(spark, str(tmp_path)).collect() == []
