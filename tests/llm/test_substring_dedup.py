"""Tests for substring deduplication against a brute-force count of every window in the corpus."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from matchform.llm import substring_dedup
from matchform.llm.substring_dedup import (
    deep_shallow_sort,
    remove_repeated_substrings,
    find_repeated_ranges,
    substring_dedup_report,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)


def reference_substring_dedup(rows, min_length):
    """Return the ID, removed spans and remaining bytes of each row, computed by brute force."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(text[i : i + min_length]) for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(byte for byte, masked in zip(text, mask) if not masked)
        results.append(
            (doc_id, [match.span() for match in re.finditer(b"x+", mask)], kept_bytes)
        )
    return sorted_rows(results)


def reference_passages(rows, min_words):
    """Return the ID and shared word spans of each distinct row that shares a passage with another."""
    words = {row: (row[1] or "").encode().lower().split() for row in rows}
    windows = {
        row: list(map(hash, zip(*(tokens[shift:] for shift in range(min_words)))))
        for row, tokens in words.items()
    }
    doc_counts, results = defaultdict(int), []
    for window in itertools.chain.from_iterable(map(set, windows.values())):
        doc_counts[window] += 1
    for row, doc_windows in windows.items():
        mask = bytearray(len(words[row]))
        for start in (
            start for start, window in enumerate(doc_windows) if doc_counts[window] > 1
        ):
            mask[start : start + min_words] = b"x" * min_words
        results.append((row[0], [match.span() for match in re.finditer(b"x+", mask)]))
    return sorted_rows(result for result in results if result[1])


def collect_passages(docs):
    passages_by_doc = {
        (row.doc_id, row.text): row.shared_passages
        for row in docs.collect()
        if row.shared_passages
    }
    return sorted_rows(
        (doc_id, list(map(tuple, passages)))
        for (doc_id, _), passages in passages_by_doc.items()
    )


def collect_results(docs):
    return sorted_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in docs.collect()
    )


@pytest.mark.parametrize("seed", range(10))
def test_deep_shallow_sort_orders_strings_with_long_common_prefixes(seed):
    rng = random.Random(seed)
    prefix = bytes(rng.choices(b"ab\x00", k=90))
    suffixes = [
        prefix[: rng.randint(0, 90)]
        + bytes(rng.choices(b"ab\x00", k=rng.randint(0, 5)))
        for _ in range(600)
    ]
    indices = deep_shallow_sort(suffixes)
    assert sorted(indices) == list(range(600)) and [
        suffixes[i] for i in indices
    ] == sorted(suffixes)


@pytest.mark.parametrize(
    ("min_length", "max_bucket_pieces"), [(13, 20_000), (60, 20_000), (30, 2)]
)
def test_overlapping_periodic_and_edited_repeats_match_brute_force(
    spark, monkeypatch, min_length, max_bucket_pieces
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_SCAN", 150)
    rng = random.Random(min_length)
    source = generate_text(0, 40)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(60)]
    for i in range(80):
        start = rng.randrange(len(source))
        texts.append(
            generate_text(100 + i, 4)
            + source[start : start + rng.randint(5, 90)]
            + generate_text(200 + i, 4)
        )
    texts += [
        "z" * min_length,
        "y" * (min_length + 1),
        "xwv" * 150,
        "u" * (min_length - 1),
        "u" * (min_length - 1),
    ]
    result = remove_repeated_substrings(
        make_documents(spark, texts), min_length, max_bucket_pieces
    )
    assert collect_results(result) == reference_substring_dedup(
        list(enumerate(texts)), min_length
    )


@pytest.mark.parametrize("seed", range(30))
def test_repeated_ranges_across_owners_match_pairwise_comparison(seed):
    rng = random.Random(seed)
    chunks = [bytes(rng.choices(b"ab", [5, 1], k=16)) for _ in range(80)]
    anchors = [rng.randint(4, 8) for _ in chunks]
    owners = rng.choices([1, 2, 3, None], [9, 3, 1, seed % 2], k=80)
    expected = {}
    for i, j in itertools.permutations(range(80), 2):
        left_lcp = len(
            os.path.commonprefix([chunks[k][: anchors[k]][::-1] for k in (i, j)])
        )
        right_lcp = len(os.path.commonprefix([chunks[k][anchors[k] :] for k in (i, j)]))
        if left_lcp + right_lcp >= 12 and (owners[i] is None or owners[i] != owners[j]):
            start, end = expected.get(i, (16, 0))
            expected[i] = min(start, anchors[i] - left_lcp), max(
                end, anchors[i] + right_lcp
            )
    assert find_repeated_ranges(chunks, anchors, owners, 12) == expected


@pytest.mark.parametrize(("min_words", "max_bucket_pieces"), [(12, 20_000), (6, 2)])
def test_only_cross_document_passages_count_as_shared(
    spark, min_words, max_bucket_pieces
):
    rng = random.Random(min_words)
    shared_words = generate_text(0, 60).split()
    unshared_text = generate_text(1, 25)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(40)]
    for i in range(60):
        start = rng.randrange(len(shared_words))
        passage = " ".join(shared_words[start : start + rng.randint(3, 25)])
        texts.append(
            " x ".join(
                f"{generate_text(100 * i + j, 3)}\n{passage}" for j in range(1 + i % 3)
            )
        )
    texts += [
        " ".join(f"{unshared_text} {i}" for i in range(9)),
        "z " * 99,
        "Y " * min_words,
        "y\t" * min_words,
    ]
    expected = reference_passages(list(enumerate(texts)), min_words)
    result = remove_repeated_substrings(
        make_documents(spark, texts), 400, max_bucket_pieces, min_words
    )
    assert collect_passages(result) == expected and collect_results(
        result
    ) == reference_substring_dedup(list(enumerate(texts)), 400)
    assert {doc_id for doc_id, _ in expected if doc_id >= 100} == {102, 103}


def test_51_word_passage_below_min_length_is_reported_but_not_removed(spark, tmp_path):
    words = [f"w{i}" for i in range(51)]
    passages = [
        words,
        words,
        words[:50] + ["other"],
        [*words[::-1], *words[::-1], *words[::-1]],
    ]
    texts = [
        f"{generate_text(seed, 30)}{seed} {' '.join(passage)} {seed}"
        for seed, passage in enumerate(passages)
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = substring_dedup_report(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_shared_words"
    )
    assert sorted(report.collect()) == [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0)]


def test_sample_corpus_report_matches_brute_force(spark, larger_sample_dir):
    texts = dict(
        spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_substring_dedup(
            list(texts.items()), 400
        )
    ]
    shared_word_counts = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans in reference_passages(texts.items(), 51)
    }
    report = sorted(substring_dedup_report(spark, larger_sample_dir).collect())
    assert report == sorted(
        (*row, shared_word_counts.get(row[0], 0)) for row in expected
    )
    assert any(0 < n_removed < size for _, size, n_removed, _, _ in expected)


def test_handles_edge_case_rows(spark):
    result = remove_repeated_substrings(
        make_edge_case_documents(spark), passage_words=2
    )
    assert collect_results(result) == reference_substring_dedup(EDGE_CASE_ROWS, 400)
    assert result.select("doc", "spans").distinct().collect() == [("extra", "extra")]
    assert collect_passages(result) == reference_passages(EDGE_CASE_ROWS, 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []
