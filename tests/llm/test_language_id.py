"""Tests for language identification: held-out accuracy and parity with an unhashed naive Bayes reference."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, when

from matchform.llm import language_id
from matchform.llm.language_id import (
    NUM_BUCKETS,
    document_languages,
    fit_language_model,
    with_language,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
)

LABELLED_SCHEMA = "lang string, text string"


def ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[start : start + size]
        for size in range(1, 5)
        for start in range(len(padded) - size + 1)
    ]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = (
        document_languages(spark, sample_dir)
        .filter(col("held_out"))
        .join(docs, "doc_id")
        .collect()
    )
    assert len(held_out) > 30
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)


def test_score_matches_naive_bayes_posterior(spark):
    examples = [("xx", "abab aba"), ("xx", "Ab"), ("yy", "bébé abba")]
    scores = {}
    for language in ["xx", "yy"]:
        lang_texts = [text for lang, text in examples if lang == language]
        counts = Counter(ngram for text in lang_texts for ngram in ngrams(text))
        likelihoods = [
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * NUM_BUCKETS)
            for ngram in ngrams("Bba")
        ]
        scores[language] = len(lang_texts) * math.prod(likelihoods)
    model = fit_language_model(
        spark.createDataFrame([*examples, (None, "bba"), ("zz", None)], LABELLED_SCHEMA)
    )
    row = with_language(make_documents(spark, ["Bba"]), model).first()
    assert model.languages == ["xx", "yy"]
    assert (row.lang_pred, 1 - row.score) == (
        "yy",
        pytest.approx(scores["xx"] / sum(scores.values()), rel=1e-3),
    )


def test_sample_corpus_predictions_match_reference_naive_bayes_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = docs.collect()
    counts = {}
    doc_counts = Counter()
    for row in rows:
        if zlib.crc32(str(row.doc_id).encode()) % 4 != 2 and any(
            map(str.isalpha, row.text)
        ):
            counts.setdefault(row.lang, Counter()).update(ngrams(row.text))
            doc_counts[row.lang] += 1
    totals = {
        language: lang_counts.total() + 0.1 * NUM_BUCKETS
        for language, lang_counts in counts.items()
    }

    def predict_language(text):
        def log_score(lang):
            terms = (
                freq * math.log((counts[lang][ngram] + 0.1) / totals[lang])
                for ngram, freq in ngram_freqs.items()
            )
            return math.log(doc_counts[lang]) + sum(terms)

        ngram_freqs = Counter(ngrams(text))
        return (
            max(sorted(counts), key=log_score) if any(map(str.isalpha, text)) else "und"
        )

    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs.withColumn("lang", when(held_out, "xx").otherwise(docs.lang)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predicted = dict(
        document_languages(spark, str(tmp_path)).select("doc_id", "lang_pred").collect()
    )
    # Hash collisions merge a few n-grams, which can flip the prediction for a text with no clear language.
    assert (
        sum(predicted[row.doc_id] != predict_language(row.text) for row in rows)
        <= len(rows) // 100
    )


def test_distinguishes_513_languages(spark):
    examples = [(f"l{i:03d}", chr(0x4E00 + i) * 5) for i in range(513)]
    model = fit_language_model(
        spark.createDataFrame(examples, LABELLED_SCHEMA).coalesce(2)
    )
    result = with_language(
        make_documents(spark, [text for _, text in examples]).coalesce(2), model
    )
    assert (
        [row.lang_pred for row in sorted(result.collect())]
        == model.languages
        == [lang for lang, _ in examples]
    )


def test_scores_are_independent_of_language_block_size(spark, monkeypatch):
    examples = spark.createDataFrame(
        zip("vwxyz", ["ab", "abc", "bca", "ab", "cab"]), LABELLED_SCHEMA
    ).coalesce(1)
    docs = make_documents(spark, ["a", "ab", "c", None]).coalesce(1)
    expected = with_language(docs, fit_language_model(examples)).collect()
    monkeypatch.setattr(language_id, "LANGUAGES_PER_BLOCK", 2)
    actual = with_language(docs, fit_language_model(examples)).collect()
    assert list(map(tuple, sorted(actual))) == [
        (*row[:3], pytest.approx(row.score)) for row in sorted(expected)
    ]


def test_handles_edge_cases_and_ties(spark):
    model = fit_language_model(
        spark.createDataFrame([("yy", "same"), ("xx", "same")], LABELLED_SCHEMA)
    )
    result = with_language(make_edge_case_documents(spark), model).select(
        "doc_id", "lang_pred", "score"
    )
    expected = [
        (
            (doc_id, "xx", 0.5)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(result.collect()) == sorted_rows(expected)
    assert with_language(make_documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert with_language(make_documents(spark, ["words"]), model).collect() == [
        (0, "words", "und", 0.0)
    ]
