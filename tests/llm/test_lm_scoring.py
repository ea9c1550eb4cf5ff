"""Test language model scores against exact counts, for both broadcast and sharded models."""

import math
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import lm_scoring
from matchform.llm.lm_scoring import (
    LEVEL_THRESHOLDS,
    build_bloom_filter,
    fit_ngram_model,
    language_model_scores,
    score_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


class ReferenceModel:
    """N-gram model with the same quantisation and smoothing, using exact dictionaries instead of Bloom filters."""

    def __init__(self, texts, laws=()):
        self.laws = laws
        padded = [(None, *tokenize(text)) for text in texts]
        self.tokens = Counter(token for tokens in padded for token in tokens[1:])
        self.ngrams = Counter(
            tokens[i : i + n]
            for tokens in padded
            for n in [2, 3]
            for i in range(len(tokens) - n + 1)
        )
        self.total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)

    def count(self, ngram):
        count = self.tokens[ngram[0]] if len(ngram) == 1 else self.ngrams[ngram]
        level = bisect_right(LEVEL_THRESHOLDS, count)
        return (
            math.sqrt(LEVEL_THRESHOLDS[level - 1] * (LEVEL_THRESHOLDS[level] - 1))
            if count
            else 0
        )

    def base(self, text):
        counts = [self.tokens[token] for token in tokenize(text)]
        score = sum(math.log10((count + 0.1) / self.total) for count in counts)
        return len(counts), sum(map(bool, counts)), pytest.approx(score, rel=1e-10)

    def score(self, text):
        tokens, score = (None, *tokenize(text)), 0.0
        for end in range(1, len(tokens)):
            probability = (self.count(tokens[end : end + 1]) + 0.1) / self.total
            for context_len in range(1, min(end, 2) + 1):
                context_count = self.count(tokens[end - context_len : end])
                count = self.count(tokens[end - context_len : end + 1])
                factor, exponent = self.laws[context_len - 1]
                weight = context_count and context_count / (
                    context_count + factor * context_count**exponent
                )
                probability = (1 - weight) * probability + weight * count / max(
                    context_count, 1
                )
            score += math.log10(probability)
        return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(1 << 64, size=40_000, dtype=np.uint64) | 1
    counts = rng.zipf(1.7, 20_000)
    tables = lm_scoring.load_shard_tables(
        [(0, build_bloom_filter(keys[:20_000], counts).tobytes(), b"")], range(1)
    )
    levels, _ = tables.look_up(keys, shard_bits=0)
    true_levels = np.concatenate(
        [np.searchsorted(LEVEL_THRESHOLDS, counts, side="right"), np.zeros(20_000)]
    )
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.02
    singleton_filter = build_bloom_filter(keys - 1, np.ones(len(keys), int))
    singleton_levels, _ = lm_scoring.load_shard_tables(
        [(0, singleton_filter.tobytes(), b"")], range(1)
    ).look_up(keys - 1, shard_bits=0)
    assert (singleton_levels >= 1).all() and (singleton_levels > 1).mean() < 0.03


@pytest.mark.parametrize(
    ("bits_per_entry", "error"), [(lm_scoring.BITS_PER_ENTRY, 0.005), (2_000, 1e-5)]
)
def test_scores_match_reference_within_bloom_filter_error(
    spark, sample_dir, monkeypatch, bits_per_entry, error
):
    monkeypatch.setattr(lm_scoring, "BITS_PER_ENTRY", bits_per_entry)
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    reference = ReferenceModel(
        train_texts, fit_ngram_model(make_documents(spark, train_texts)).successor_laws
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.tokens.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference.base(
            texts[row.doc_id]
        )
    assert (
        np.mean(
            [abs(row.score / reference.score(texts[row.doc_id]) - 1) for row in rows]
        )
        < error
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_fitted_power_laws_predict_distinct_and_singleton_ngram_counts(spark):
    texts = [generate_text(seed % 150, 200) for seed in range(170)]
    model = fit_ngram_model(make_documents(spark, texts))
    reference = ReferenceModel(texts)
    higher_order_counts = [
        [count for ngram, count in reference.ngrams.items() if len(ngram) == order]
        for order in [2, 3]
    ]
    counts_by_order = [list(reference.tokens.values()), *higher_order_counts]
    for power_law, contexts, ngrams in zip(
        model.successor_laws, map(np.array, counts_by_order), counts_by_order[1:]
    ):
        assert (contexts ** power_law[1]).sum() == pytest.approx(len(ngrams), rel=0.01)
        assert contexts @ (
            1 - lm_scoring.witten_bell_weight(contexts - 1, power_law)
        ) == pytest.approx(ngrams.count(1), rel=0.01)


def test_singleton_ngrams_raise_score_and_duplicate_documents_score_highest(spark):
    texts = [generate_text(seed, 200) for seed in [*range(40), 0]]
    model = fit_ngram_model(make_documents(spark, texts))
    rows = sorted(
        score_texts(
            make_documents(spark, [*texts, generate_text(99, 200)]), model
        ).collect()
    )
    seen_twice = rows[0]
    seen_once = rows[1]
    unseen = rows[-1]
    assert seen_twice.score > seen_once.score > unseen.score + 200
    assert seen_twice.n_repeated == 200 > 10 * seen_once.n_repeated


def test_messages_per_task_are_bounded_regardless_of_shard_count(spark):
    keys = np.sort(
        np.random.default_rng(0).integers(1 << 64, size=3_000, dtype=np.uint64)
    )
    encoded = lm_scoring.encode_messages([keys], lm_scoring.HOP_BITS)
    routed = lm_scoring.route_messages(
        spark.createDataFrame(pa.Table.from_batches([encoded])), 1, bits=10
    ).collect()
    assert len(encoded) <= 256 < len(routed) <= 1024
    actual = [
        (key, shard_id)
        for shard_id, payload in routed
        for key in lm_scoring.decompress_columns(payload, 1)[0].tolist()
    ]
    assert sorted(actual) == [(key, key >> 54) for key in keys.tolist()]


def test_word_order_affects_ngram_score_but_not_base_score(spark):
    model = fit_ngram_model(make_documents(spark, [generate_text(1, 50)] * 5))
    reversed_text = " ".join(reversed(generate_text(1, 50).split()))
    seen, unseen = sorted(
        score_texts(
            make_documents(spark, [generate_text(1, 50), reversed_text]), model
        ).collect()
    )
    assert (
        seen.base_score == pytest.approx(unseen.base_score)
        and seen.score > unseen.score + 20
    )


def test_edge_case_scores_match_with_and_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COUNTING_BYTES", 50_000)
    docs = make_edge_case_documents(spark)
    model = fit_ngram_model(docs)
    reference = ReferenceModel(text for _, text in EDGE_CASE_ROWS)
    broadcast_scores = score_texts(docs, model).collect()
    expected = [(doc_id, *reference.base(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert sorted_rows(row[:4] for row in broadcast_scores) == sorted_rows(expected)

    monkeypatch.setattr(lm_scoring, "HOP_BITS", 3)
    assert sorted(fit_ngram_model(docs).shards.collect()) == sorted(
        model.shards.collect()
    )
    monkeypatch.setattr(lm_scoring, "TEXT_BYTES_PER_SHARD", 2_000)
    assert sorted_rows(
        score_texts(docs, model, max_broadcast_bytes=0).collect()
    ) == sorted_rows(broadcast_scores)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1 << 20])
def test_empty_tables(spark, max_broadcast_bytes):
    model = fit_ngram_model(make_documents(spark, []))
    assert score_texts(
        make_documents(spark, ["a b"]), model, max_broadcast_bytes
    ).collect() == [(0, 3, 0, 0.0, 0.0, 0)]
    assert (
        score_texts(make_documents(spark, []), model, max_broadcast_bytes).collect()
        == []
    )


def test_batching_and_partial_broadcast_do_not_change_scores(spark, monkeypatch):
    docs = make_documents(spark, [generate_text(seed % 30, 200) for seed in range(40)])
    model = fit_ngram_model(docs)
    expected = sorted(score_texts(docs, model).collect())
    monkeypatch.setattr(lm_scoring, "MIN_WAVE_BYTES", 1_000)
    assert (
        sorted(
            score_texts(
                docs, model, max_broadcast_bytes=21 * model.largest_bloom
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("rows", [1, 2, 1_000])
def test_compression_round_trips_and_constant_column_adds_fixed_overhead(rows):
    keys = np.random.default_rng(rows).integers(1 << 64, size=rows, dtype=np.uint64)
    columns = [keys, np.full(rows, (1 << 64) - 3, np.uint64), keys % 300]
    assert np.array_equal(
        lm_scoring.decompress_columns(lm_scoring.compress_columns(*columns), 3), columns
    )
    assert (
        len(lm_scoring.compress_columns(*columns[:2]))
        == len(lm_scoring.compress_columns(keys)) + 16
    )
