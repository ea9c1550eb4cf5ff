"""Packs tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each partition streams its documents through a fixed number of open windows (bins), so neither memory nor shuffle size
grows with the corpus. Only windows still open at the end of a partition are shuffled and repacked.
"""

import itertools
import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, crc32, when
from tokenizers import Tokenizer

from matchform.llm.text import iter_text_slices
from matchform.sources.scratch import new_scratch_dir

# Pre-tokenisation regex that byte-level BPE uses to split text before applying merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken is several times faster than tokenizers, but its regex engine overflows the stack on very long whitespace
# runs, and it is slow on very long words. Such texts fall back to tokenizers, which produces the same ids.
LONG_RUN_CHARS = 20_000
LONG_RUN_PATTERN = re.compile(
    rf"(?<!\s)\s{{{LONG_RUN_CHARS}}}|(?<!\S)\S{{{LONG_RUN_CHARS}}}"
)

# Number of partitions whose unfinished windows are merged by a single task.
PARTITIONS_PER_MERGE = 8
ROWS_PER_BATCH = 256

# Unfinished windows are written last, so small row groups let their scan skip most of each file. Dictionary encoding
# is disabled because pieces rarely repeat.
PARQUET_OPTIONS = {"parquet.block.size": 4 << 20, "parquet.enable.dictionary": False}

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_tokens long, "
    "merge_group long, token_ids binary"
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def read_merge_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE file of the ``tokenizers`` library, as bytes with their ids.

    Such a file numbers its tokens in merge order, so tiktoken gives the same ids from it, several times faster.
    """
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    # The file stores visible Latin-1 bytes unchanged and remaps all other bytes to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    to_latin1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_ids = {token["id"] for token in config["added_tokens"]}
    return {
        token.translate(to_latin1).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in special_ids
    }


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, max_padding: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Pack a stream of pieces with at most ``open_windows`` windows in memory, yielding ``(window, finished)`` pairs.

    Each piece goes to the window with the tightest fit. If it fits none and the window limit is reached, the fullest
    window is emitted, first being filled with the head of the piece if its padding would exceed ``max_padding``.
    Windows that still exceed ``max_padding`` at the end of the stream are marked unfinished.
    """
    windows: list[tuple[int, list[Piece]]] = []
    for piece in pieces:
        while len(piece.ids):
            best_fit_idx = bisect_left(windows, len(piece.ids), key=itemgetter(0))
            if best_fit_idx < len(windows):
                free_space, window = windows.pop(best_fit_idx)
            elif len(piece.ids) >= capacity or len(windows) < open_windows:
                free_space, window = capacity, []
            else:
                free_space, window = windows.pop(0)
                if free_space <= max_padding:
                    yield window, True
                    continue
            head, piece = piece.cut(free_space)
            window.append(head)
            if len(head.ids) == free_space:
                yield window, True
            else:
                insort(windows, (free_space - len(head.ids), window), key=itemgetter(0))
    for free_space, window in windows:
        yield window, free_space <= max_padding


def repack_unfinished_windows(
    pieces: list[Piece], capacity: int, open_windows: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Repack pieces longest first, halving the window limit each pass until at most one window is underfilled."""
    while pieces:
        pieces.sort(key=lambda piece: (-len(piece.ids), piece.doc_id or 0, piece.start))
        windows = list(pack_best_fit(pieces, capacity, open_windows, max_padding))
        yield from (
            window for window, finished in windows if finished or open_windows == 1
        )
        open_windows //= 2
        pieces = [
            piece
            for window, finished in windows
            if open_windows and not finished
            for piece in window
        ]


def iter_piece_batches(
    sequences: Iterable[tuple[int | None, list[Piece]]], merge_group: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``(sequence_id, window)`` pairs to Arrow record batches matching ``PIECE_SCHEMA``."""

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, window in sequences:
            *offsets, total = itertools.accumulate(
                (len(piece.ids) for piece in window), initial=0
            )
            for (doc_id, start, doc_tokens, ids), offset in zip(window, offsets):
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, total, merge_group, ids.tobytes()

    fields = map(str.split, PIECE_SCHEMA.split(","))
    schema = pa.schema(
        [
            (name, pa.binary() if dtype == "binary" else pa.int64())
            for name, dtype in fields
        ]
    )
    rows = iter_rows()
    while batch := list(itertools.islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    eos_token_id: int = 0,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and pack into sequences of at most ``sequence_length`` tokens.

    Returns one row per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id``, its ``offset`` within that sequence's ``sequence_tokens``, and its
    ``token_ids`` as little-endian uint32. Sequence ids are unique but not consecutive. At most one sequence per 8
    partitions needs more than ``max_padding`` padding tokens.

    Null or empty text produces only the EOS token. Long text spans multiple sequences, even if it is a single word or
    all whitespace. Special token strings in the text are encoded as plain text. All rows are packed, including
    duplicates and null ids. Best-fit ties go to the least recently updated window. Other columns are ignored, and
    empty input produces empty output.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    spark = docs.sparkSession
    ranks_bc = spark.sparkContext.broadcast(read_merge_ranks(tokenizer_file))
    tokenizer_json_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_fallback(text: str) -> np.ndarray:
        tokenizer = Tokenizer.from_str(tokenizer_json_bc.value)
        tokenizer.encode_special_tokens = True
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        # This special token is never emitted. With none registered, tiktoken would check for one at every byte.
        dummy_tokens = {"<|endoftext|>": len(ranks_bc.value)}
        encoder = tiktoken.Encoding(
            "bpe",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks_bc.value,
            special_tokens=dummy_tokens,
        )
        eos = np.array([eos_token_id], np.uint32)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                for doc_id, text in zip(
                    batch["doc_id"][row_slice].to_pylist(), texts.to_pylist()
                ):
                    text = text.decode(errors="replace")
                    if len(text) >= LONG_RUN_CHARS and LONG_RUN_PATTERN.search(text):
                        text_ids = encode_fallback(text)
                    else:
                        text_ids = encoder.encode_to_numpy(text, disallowed_special=())
                    ids = np.concatenate([text_ids, eos], dtype="<u4")
                    yield Piece(doc_id, 0, len(ids), ids)

    # The upper 32 bits of a sequence id hold the partition or merge group. First-pass ids are even; merged ids are odd.
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        sequence_ids = itertools.count(partition_id << 32, 2)
        windows = pack_best_fit(
            tokenise_batches(batches), sequence_length, open_windows, max_padding
        )
        sequences = (
            (next(sequence_ids) if finished else None, window)
            for window, finished in windows
        )
        yield from iter_piece_batches(sequences, partition_id // PARTITIONS_PER_MERGE)

    def merge_partitions(unfinished: pa.Table) -> pa.Table:
        group_id = unfinished["merge_group"][0].as_py()
        pieces = [
            Piece(
                row["doc_id"],
                row["start"],
                row["doc_tokens"],
                np.frombuffer(row["token_ids"], "<u4"),
            )
            for row in unfinished.to_pylist()
        ]
        windows = repack_unfinished_windows(
            pieces, sequence_length, open_windows, max_padding
        )
        return pa.Table.from_batches(
            iter_piece_batches(
                zip(itertools.count((group_id << 32) + 1, 2), windows), group_id
            )
        )

    # Materialise the first pass so texts are tokenised once and finished sequences keep their ids on executor loss.
    path = new_scratch_dir(spark, "packed-pieces")
    packed_df = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )
    packed_df.write.options(**PARQUET_OPTIONS).parquet(path)
    pieces_df = spark.read.parquet(path)
    unfinished_df = pieces_df.filter(col("sequence_id").isNull())
    merged_df = unfinished_df.groupBy("merge_group").applyInArrow(
        merge_partitions, PIECE_SCHEMA
    )
    return (
        pieces_df.filter(col("sequence_id").isNotNull())
        .unionByName(merged_df)
        .drop("merge_group")
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids.

    ``padding`` is 1,024 minus the length of the piece's sequence, or 0 if that length is a power of two.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    padding = when(bit_count("sequence_tokens") == 1, 0).otherwise(
        1024 - col("sequence_tokens")
    )
    return pack_sequences(docs, tokenizer_file, sequence_length=1024).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        padding.alias("padding"),
    )
