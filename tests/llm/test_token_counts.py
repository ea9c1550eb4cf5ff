"""Tests for token counts against the tokenizers package. The garbled texts are synthetic test data."""

import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchform.llm import token_counts
from matchform.llm.token_counts import (
    TokenCounter,
    count_bpe_tokens,
    document_token_counts,
    with_token_count,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_token_counts(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def reference_token_count(symbols, ranks):
    while pairs := [
        (ranks[pair], index)
        for index, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        index = min(pairs)[1]
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]
    return len(symbols)


def test_heap_based_bpe_matches_linear_search_reference():
    rng = random.Random(0)
    for _ in range(300):
        vocab, ranks = list("ab"), {}
        for _ in range(12):
            pair = rng.choice(vocab), rng.choice(vocab)
            ranks.setdefault(pair, len(ranks))
            vocab.append("".join(pair))
        symbols = rng.choices("ab", k=rng.randint(1, 40))
        assert count_bpe_tokens(symbols, ranks) == reference_token_count(symbols, ranks)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_garbled_unicode_counts_match_library(monkeypatch, name):
    monkeypatch.setattr(token_counts, "REMEMBERED_STRINGS", 50)
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0\u2028\u3000\u200b\x00\u0301\u0308\u1112\u1161ΣİßǅＡ½٣😀한.,-'1"
    ]
    fragments += [
        "the",
        "ing",
        "É",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "aaaa",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
            for _ in range(500)
        )
    ]
    with open(tokenizer_path(name), encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    assert counter.ignores_space == (name == TOKENIZER_FILES[0])
    counts = counter.count_texts(
        pa.array([text.encode() for text in texts], pa.large_binary())
    )
    assert counts.tolist() == library_token_counts(name, texts)


def test_sample_corpus_counts_match_library(spark, larger_sample_dir):
    texts = dict(
        spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    counts = zip(
        texts.items(), library_token_counts(TOKENIZER_FILES[0], texts.values())
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in counts
    ]
    assert sorted(document_token_counts(spark, larger_sample_dir).collect()) == sorted(
        expected
    )
    assert any(over_limit for *_, over_limit in expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows(spark, name):
    docs = make_edge_case_documents(spark)
    result = with_token_count(docs, tokenizer_path(name))
    expected = zip(
        [doc_id for doc_id, _ in EDGE_CASE_ROWS],
        library_token_counts(name, [text for _, text in EDGE_CASE_ROWS]),
    )
    assert result.columns == docs.columns
    assert sorted_rows(result.select("doc_id", "n_tokens").collect()) == sorted_rows(
        expected
    )


def test_handles_very_long_words_and_whitespace_runs(spark):
    texts = ["ab" * 200_000, "x" + " " * 1_200_000 + "y"]
    counts = with_token_count(
        make_documents(spark, texts), tokenizer_path(TOKENIZER_FILES[0])
    ).select("doc_id", "n_tokens")
    assert sorted(counts.collect()) == list(
        enumerate(library_token_counts(TOKENIZER_FILES[0], texts))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_token_count(
            make_documents(spark, []), tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_model():
    with open(tokenizer_path(TOKENIZER_FILES[0]), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter(json.dumps(config))
