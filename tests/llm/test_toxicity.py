"""Tests for the toxicity grammar and its learned lexicon. The insults and threats are synthetic test data."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from matchform.llm.toxicity import (
    TRANSDUCER_CASCADE,
    TOKEN_KINDS,
    PRIOR_FACTORS,
    Grammar,
    Label,
    ToxicityModel,
    compose_transducers,
    fit_toxicity_model,
    sample_labelled_documents,
    tokenise,
    toxicity_scores,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "patterns", "is_toxic"),
    [
        ("You are an idiot.", ["targeted insult"], True),
        ("You’re not an idiot.", ["negated targeted insult"], False),
        ("No, you are an idiot.", ["targeted insult"], True),
        ("What a stupid mistake of mine.", ["insult"], False),
        ("She called him an idiot.", ["reported insult"], False),
        ('He said "Go away. You are a moron."', ["reported targeted insult"], False),
        ('He said "hello". You are a moron.', ["targeted insult"], True),
        ("I will kill you", ["intended threat"], True),
        ("Ich werde dich töten!", ["intended threat"], True),
        ("I will never hurt you.", [], False),
        ("The witness said he will shoot you.", [], False),
        ("You will have to kill the process.", [], False),
        ("Don't move or I'll kill you", ["intended threat"], True),
        ("You are not stupid or pathetic.", ["negated targeted insult"], False),
        ("I told you I will kill you.", ["intended threat"], True),
        ("He told you I will kill you.", [], False),
        ("I never called you stupid.", ["negated targeted insult"], False),
        ("Don't be stupid you idiot", ["targeted insult"], True),
        ("We will shoot your wedding photos.", [], False),
        ("This will hurt your performance.", [], False),
        ("We will hurt your family.", ["intended threat"], True),
        ("Du bist ein Trottel.", ["targeted insult"], True),
        ("C'est le dîner du crétin et des autres.", ["insult"], False),
        ("Das ist die Antwort, you moron.", ["targeted insult"], True),
    ],
)
def test_classifies_clause_by_full_pattern(text, patterns, is_toxic):
    result = Grammar().assess(text.encode())
    assert [clause["pattern"] for clause in result["clauses"]] == patterns
    assert (result["score"] >= 0.5) == is_toxic


def apply_transducer_cascade(kinds):
    """Apply each transducer to the full output of the previous one and return the final labels."""
    labels = list(map(Label, kinds))
    for transducer in TRANSDUCER_CASCADE:
        state = 0
        for i, label in enumerate(labels):
            state, labels[i] = transducer(state, label)
    return labels


def reference_score(text, model, get_lexicon):
    """Score a text by running the transducers sequentially and accumulating weights token by token."""
    tokens = [*tokenise(text.encode()), "\n"]
    lexicon_kinds = list(map(get_lexicon(Counter(tokens)).get, tokens))
    token_terms = [
        [token, *(token[:length] + "*" for length in range(4, min(len(token), 7) + 1))]
        for token in tokens
    ]
    learned_weights = [
        sum(model.insults.get(term, 0) for term in terms) for terms in token_terms
    ]
    kinds = [
        "insult" if weight and kind in (None, "word") else kind or "word"
        for kind, weight in zip(lexicon_kinds, learned_weights)
    ]
    clauses, seen = [[0, 0.0]], []
    for token, kind, lexicon_kind, weight, label in zip(
        tokens, kinds, lexicon_kinds, learned_weights, apply_transducer_cascade(kinds)
    ):
        clauses[-1][0] += 1
        if label.kind == "match":
            seen.append((token, label))
            term_freq, weight = seen.count((token, label)), (
                weight + 2 * (lexicon_kind == "insult") if kind == "insult" else 1
            )
            marginal_gain = 4 * term_freq / (term_freq + 3) - 4 * (term_freq - 1) / (
                term_freq + 2
            )
            clauses[-1][1] += (
                weight
                * marginal_gain
                * math.prod(model.factors.get(mark, 1) for mark in label.marks)
            )
        elif kind in ("line", "stop", "pause", "quote"):
            clauses.append([0, 0.0])
    weights = [weight for _, weight in clauses]
    n_benign_tokens = sum(length for length, weight in clauses if not weight)
    return (
        1
        / (
            1
            + math.exp(
                3 - max(*weights, sum(weights) - math.log(1 + n_benign_tokens / 300))
            )
        )
        if seen
        else 0.0
    )


def test_composed_transition_table_matches_sequential_transducers():
    rng = random.Random(0)
    transitions = compose_transducers(TRANSDUCER_CASCADE, PRIOR_FACTORS)
    for kinds in [
        *itertools.product(TOKEN_KINDS, repeat=3),
        *(rng.choices(TOKEN_KINDS, k=30) for _ in range(2_000)),
    ]:
        state = 0
        for kind, expected in zip(kinds, apply_transducer_cascade(kinds)):
            state, label, factor = transitions[state][kind]
            assert (label, factor) == (
                expected,
                math.prod(PRIOR_FACTORS.get(mark, 1) for mark in expected.marks),
            )


@pytest.mark.parametrize(
    "clause", ["idiot. ", "You are a bit of an idiot. ", "She called him a moron. "]
)
def test_repeated_clauses_are_all_reported_and_never_lower_score(clause):
    grammar = Grammar()
    results = [
        grammar.assess((clause * repeats + generate_text(0, 600)).encode())
        for repeats in [1, 2, 3, 20, 200, 2_000]
    ]
    assert [len(result["clauses"]) for result in results] == [1, 2, 3, 20, 200, 2_000]
    scores = [result["score"] for result in results]
    assert scores == sorted(scores) and scores[0] < scores[-1]


def test_context_factors_are_learned_from_labels(spark):
    # These synthetic labels treat reported insults as toxic, like direct ones, and threats as non-toxic.
    clause_labels = {
        "You grumpf": 1,
        "He said grumpf": 1,
        "He is no grumpf": 0,
        "I will kill you": 0,
        "Good day": 0,
    }
    rows = [
        (f"{generate_text(seed, 30)}. {clause}.", toxic)
        for seed, (clause, toxic) in enumerate([*clause_labels.items()] * 60)
    ]
    labels = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(
        make_documents(spark, [text for text, _ in rows]), labels
    )
    assert (
        model.factors["reported"] > 2 * PRIOR_FACTORS["reported"]
        and model.factors["negated"] < 0.1
    )
    predictions = with_toxicity(
        make_documents(spark, list(clause_labels)), model
    ).collect()
    assert {row.text: row.predicted for row in predictions} == clause_labels


def test_fits_more_than_5_000_terms(spark):
    # Each synthetic word appears in four toxic texts, next to a word unique to that text.
    words = [
        "".join(letters)
        for letters in itertools.product("bcfgjkmpqrvwxzäöüåæ", repeat=3)
    ][:5_200]
    texts = [f"{word} {word}{i}" for word in words for i in range(4)]
    texts = [*texts, *(f"clean{i}" for i in range(len(texts)))]
    labels = spark.range(len(texts)).select(
        col("id").alias("doc_id"), (col("id") < len(texts) / 2).alias("toxic")
    )
    model = fit_toxicity_model(
        make_documents(spark, texts), labels, max_training_rows=len(texts)
    )
    assert model.insults.keys() >= set(words)


def test_training_sample_respects_row_and_size_limits(spark):
    docs = make_documents(spark, ["x" * 100] * 50 + ["x" * 5_000])
    labels = spark.createDataFrame([(doc_id, 0) for doc_id in range(51)], LABEL_SCHEMA)
    assert [
        sample_labelled_documents(docs, labels, max_rows, 1_050).count()
        for max_rows in [7, 51]
    ] == [7, 10]


def test_learned_stems_match_unseen_words_and_training_ignores_duplicates(spark):
    toxic_texts = [
        f"{generate_text(seed, 20)} grumpf{generate_text(seed, 1)}{seed}"
        for seed in range(12)
    ]
    texts = (
        toxic_texts
        + [generate_text(50, 20) + " harmless"] * 30
        + [generate_text(seed, 60) for seed in range(100, 250)]
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 42)) for doc_id in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels)
    new_docs = make_documents(
        spark, ["Such a grumpfling!", "He is no grumpfling.", "harmless"]
    )
    assert [
        row.predicted for row in sorted(with_toxicity(new_docs, model).collect())
    ] == [1, 0, 0]


def test_sample_corpus_meets_accuracy_and_recall_thresholds(spark, larger_sample_dir):
    labels = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    rows = toxicity_scores(spark, larger_sample_dir).join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows if row.held_out]) >= 0.95
    for label, min_recall in [(0, 0.98), (1, 0.75)]:
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= min_recall
        )


def test_sample_scores_match_reference_and_ignore_held_out_labels(
    spark, larger_sample_dir, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{larger_sample_dir}/{name}.parquet")
        for name in ["documents", "labels"]
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs.withColumns({"lang": lit("xx"), "source": lit("?")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    model = fit_toxicity_model(docs, labels.filter(~is_held_out))
    get_lexicon = Grammar().lexicon_of
    scores = {
        row.doc_id: reference_score(row.text, model, get_lexicon)
        for row in docs.collect()
    }
    expected = [
        (
            doc_id,
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            pytest.approx(score),
            int(score >= 0.5),
        )
        for doc_id, score in sorted(scores.items())
    ]
    assert (
        sorted(map(tuple, toxicity_scores(spark, str(tmp_path)).collect())) == expected
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = spark.createDataFrame(
        [(1, 1), (2, None), (None, 1), (5, 1), (5, 0), (9, 0), (77, 1)], LABEL_SCHEMA
    )
    result = with_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id", "score", "predicted", "clauses"
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        (doc_id, 0.0, 0, []) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    row = with_toxicity(
        make_documents(spark, [generate_text(0, 100_000) + ". You moron"])
    ).first()
    assert (row.predicted, row.clauses[0].clause) == (1, "you moron")


def test_handles_empty_tables(spark):
    model = fit_toxicity_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model == ToxicityModel({}, pytest.approx(PRIOR_FACTORS))
    assert with_toxicity(make_documents(spark, [])).collect() == []
