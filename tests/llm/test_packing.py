"""Test sequence packing: lossless token ID round trips, bounded padding and best-fit placement order."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchform.llm.packing import (
    PARTITIONS_PER_MERGE,
    Piece,
    pack_best_fit,
    repack_unfinished_windows,
    pack_sequences,
    packing_layout,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def sequence_lengths(pieces):
    """Assert that every sequence is contiguous from offset 0 and return the sorted lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_best_fit_selects_tightest_window_and_emits_fullest():
    packed = pack_best_fit(
        make_pieces([5, 7, 2, 6, 4]), capacity=10, open_windows=2, max_padding=1
    )
    lengths = [
        ([len(piece.ids) for piece in window], finished) for window, finished in packed
    ]
    assert lengths == [([7, 2], True), ([6, 4], True), ([5], False)]


def test_splits_piece_to_avoid_exceeding_max_padding():
    packed = pack_best_fit(
        make_pieces([6, 6]), capacity=10, open_windows=1, max_padding=1
    )
    assert [
        [(piece.doc_id, piece.start) for piece in window] for window, _ in packed
    ] == [[(0, 0), (1, 0)], [(1, 4)]]


@pytest.mark.parametrize("seed", range(20))
def test_repacking_preserves_tokens_and_leaves_at_most_one_short_sequence(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 250), 60]) for _ in range(200)]
    windows = list(
        repack_unfinished_windows(
            make_pieces(lengths), capacity=100, open_windows=8, max_padding=2
        )
    )
    packed = [
        (piece.doc_id, token_id)
        for window in windows
        for piece in window
        for token_id in piece.ids
    ]
    assert sorted(packed) == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]
    sizes = sorted(sum(len(piece.ids) for piece in window) for window in windows)
    assert 98 <= sizes[1] and sizes[-1] <= 100


def test_layout_covers_all_reference_token_ids(spark, sample_dir, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    pieces = packing_layout(spark, sample_dir).collect()
    covered = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[piece.start : piece.start + piece.length], "<u4"
            ).tobytes()
        )
        covered[piece.doc_id] += piece.length
    assert covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert 1016 <= lengths[1] and lengths[-1] <= 1024


def test_packs_all_edge_case_rows(spark, tokenizer_file, ids_of):
    docs = make_edge_case_documents(spark).repartition(5)
    pieces = pack_sequences(
        docs, tokenizer_file, sequence_length=64, max_padding=0
    ).collect()
    packed = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    assert packed == Counter(
        (doc_id, *token)
        for doc_id, text in EDGE_CASE_ROWS
        for token in enumerate(ids_of(text))
    )
    assert set(sequence_lengths(pieces)[1:]) == {64}


def test_whitespace_edge_cases_match_reference_tokenizer(spark, tokenizer_file, ids_of):
    rng = random.Random(0)
    parts = [*"  \n\t\u00a0\u3000\x1ca1é!", " word", "'s", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)]
    packed = defaultdict(list)
    for piece in sorted(
        pack_sequences(make_documents(spark, texts), tokenizer_file).collect()
    ):
        packed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert list(packed.values()) == [ids_of(text) for text in texts]


def test_sequence_ids_are_unique_across_merge_tasks(spark, tokenizer_file):
    docs = make_documents(spark, ["word"] * 200).repartition(PARTITIONS_PER_MERGE + 2)
    lengths = sequence_lengths(
        pack_sequences(docs, tokenizer_file, sequence_length=7, max_padding=0).collect()
    )
    assert sum(lengths) == 400 and set(lengths[2:]) == {7}


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert pack_sequences(make_documents(spark, []), tokenizer_file).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_sequences(
            make_documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_long_whitespace_and_letter_runs_match_reference_tokenizer(
    spark, tokenizer_file, ids_of
):
    texts = [
        "a" + " " * 1_200_000 + "b <|endoftext|>",
        "\u3000" * 100_000,
        "ab" * 600_000,
        " " * 19_999 + "c",
    ]
    pieces = sorted(
        pack_sequences(make_documents(spark, texts), tokenizer_file).collect()
    )
    for doc_id, text in enumerate(texts):
        packed = b"".join(piece.token_ids for piece in pieces if piece.doc_id == doc_id)
        assert np.frombuffer(packed, "<u4").tolist() == ids_of(text)


def reference_best_fit(lengths, capacity, open_windows, max_padding):
    """Return the emitted windows as lists of (document index, start, length), using a linear scan of open windows."""
    windows, emitted = [], []

    def free_space(window):
        return capacity - sum(length for *_, length in window)

    for doc_index, total in enumerate(lengths):
        start = 0
        while start < total:
            candidates = [
                window for window in windows if free_space(window) >= total - start
            ]
            can_open = total - start >= capacity or len(windows) < open_windows
            window = (
                []
                if can_open and not candidates
                else min(candidates or windows, key=free_space)
            )
            windows = [other for other in windows if other is not window]
            length = (
                0
                if window and not candidates and free_space(window) <= max_padding
                else min(free_space(window), total - start)
            )
            window += [(doc_index, start, length)] * (length > 0)
            (windows if length and free_space(window) else emitted).append(window)
            start += length
    return emitted


def test_sample_corpus_layout_matches_reference_best_fit(
    spark, larger_sample_dir, ids_of
):
    docs = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    assert docs.rdd.getNumPartitions() == 1
    doc_ids, texts = zip(*docs.select("doc_id", "text").collect())
    windows = reference_best_fit(
        [len(ids_of(text)) for text in texts], 1024, open_windows=64, max_padding=8
    )
    sequences = defaultdict(list)
    for piece in (
        packing_layout(spark, larger_sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        sequences[piece.sequence_id].append(piece[:3])
    expected = [
        [(doc_ids[doc_index], start, length) for doc_index, start, length in window]
        for window in windows
    ]
    assert [sequences[2 * i] for i in range(len(expected))] == expected != []
