"""Test the factorisation machine: linear-time scoring, feature interactions and held-out accuracy."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, crc32, lit, when

from matchform.llm.quality_classifier import (
    BYTE_CLASSES,
    NUM_FEATURES,
    NUM_STATISTICS,
    WORD_BUCKETS,
    QualityModel,
    featurise,
    fit_quality_model,
    forward,
    hash_metadata,
    quality_scores,
    with_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.1, NUM_FEATURES)
    factors = rng.normal(0, 0.1, (4, NUM_FEATURES))
    model = QualityModel(
        np.array([0.2]),
        weights,
        factors,
        np.zeros(NUM_FEATURES),
        np.ones(NUM_FEATURES),
        (),
    )
    rows = featurise(
        pa.array([b"One two two\nthree!"], pa.large_binary()), pa.array([[5]])
    )
    entries = list(zip(rows.features, rows.values.tolist()))
    interactions = sum(
        factors[:, i] @ factors[:, j] * x * y
        for (i, x), (j, y) in itertools.combinations(entries, 2)
    )
    log_odds = 0.2 + sum(weights[i] * x for i, x in entries) + interactions
    assert forward(model, rows)[0] == pytest.approx([1 / (1 + np.exp(-log_odds))])


def test_learns_interaction_between_word_and_source(spark):
    rows = [
        (i, ["apple", "lemon"][i % 2], ["shop", "blog"][i // 2 % 2]) for i in range(40)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = [
        (doc_id, int((text == "apple") == (source == "shop")))
        for doc_id, text, source in rows
    ]
    model = fit_quality_model(
        docs,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        metadata=("source",),
        steps=200,
    )
    assert (
        sorted(
            with_quality(docs, model, threshold=0.5)
            .select("doc_id", "predicted")
            .collect()
        )
        == labels
    )


def test_held_out_recall_meets_per_class_minimum(spark, larger_sample_dir):
    labels = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    rows = (
        quality_scores(spark, larger_sample_dir)
        .filter(col("held_out"))
        .join(labels, "doc_id")
        .collect()
    )
    for label, min_recall in [(0, 0.8), (1, 0.97)]:
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )


def test_handles_edge_case_rows_and_labels_regardless_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    labels = spark.createDataFrame(
        [(1, 0), (2, None), (None, 1), (5, 1), (5, 1), (6, 0), (6, 1), (9, 1)],
        LABEL_SCHEMA,
    )
    model, repartitioned_model = (
        fit_quality_model(df, labels, steps=20) for df in [docs, docs.repartition(3)]
    )
    assert (model.factors == repartitioned_model.factors).all()

    rows = with_quality(docs, model).select("doc_id", "text", "score").collect()
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(EDGE_CASE_ROWS)
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and len({row.score for row in rows if not row.text}) == 1
    )


def test_empty_tables(spark):
    model = fit_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert with_quality(
        make_documents(spark, ["text"]), model, threshold=0.5
    ).collect() == [(0, "text", 0.5, 1)]
    assert with_quality(make_documents(spark, []), model).collect() == []


def reference_features(text, metadata_bucket):
    encoded = text.encode()
    words = encoded.lower().split()
    lines = encoded.split(b"\n")
    n_bytes = max(len(encoded), 1)
    buckets = Counter(xxhash.xxh3_64_intdigest(word) % WORD_BUCKETS for word in words)
    n_words = max(len(words), 1)
    statistics = [
        math.sqrt(sum(map(encoded.count, byte_class.encode())) / n_bytes)
        for byte_class in BYTE_CLASSES
    ] + [
        math.log(1 + len(words)),
        n_words**-0.5,
        math.log(n_bytes / n_words),
        len(buckets) / n_words,
        list(buckets.values()).count(1) / n_words,
        math.hypot(*buckets.values()) / n_words,
        sum(first == second for first, second in itertools.pairwise(words)) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    word_features = {
        NUM_FEATURES - WORD_BUCKETS + bucket: math.sqrt(count / n_words)
        for bucket, count in buckets.items()
    }
    return (
        dict(enumerate(statistics))
        | {NUM_STATISTICS + metadata_bucket: 1.0}
        | word_features
    )


def test_sample_scores_match_pairwise_sums_and_ignore_held_out_labels(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ["documents", "labels"]
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs.withColumns({"lang": lit("xx"), "source": lit("?")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    model = fit_quality_model(docs, labels.filter(~held_out), metadata=("n_chars",))
    expected = {}
    for doc_id, text, (metadata_bucket,) in docs.select(
        "doc_id", "text", hash_metadata(docs, ("n_chars",))
    ).collect():
        features, values = map(
            np.array, zip(*reference_features(text, metadata_bucket).items())
        )
        values = np.clip(
            (values - model.centres[features]) / model.scales[features], -8, 8
        )
        terms = model.factors[:, features] * values
        interactions = sum(
            terms[:, i] @ terms[:, :i].sum(axis=1) for i in range(len(features))
        )
        expected[doc_id] = 1 / (
            1
            + math.exp(-model.bias[0] - model.weights[features] @ values - interactions)
        )
    scores = quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    assert dict(scores) == pytest.approx(expected, abs=1e-5)
