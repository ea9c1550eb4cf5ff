"""Counts byte-pair encoding (BPE) tokens without materializing the token sequences.

Each word starts as a linked list of symbols, with its adjacent pairs in a min-heap ordered by rank. The lowest-ranked
pair is popped and merged until none is left, and the token count is the number of symbols minus the number of merges.
This takes O(n log n) time, even for a word that is megabytes long. Text is split into words by the tokenizer file's own
normaliser and pre-tokenizer, so the results match the ``tokenizers`` package on every Unicode character. No shuffle is
required.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from tokenizers import Tokenizer

from matchform.llm.text import iter_text_slices

# The maximum number of short strings in a task's token count cache. The cache is cleared when full.
REMEMBERED_STRINGS = 1 << 19
MAX_CACHED_LENGTH = 64

SLICE_BYTES = 1 << 22
POSITION_BITS = 32
TOMBSTONE = ""


def count_bpe_tokens(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Return the number of symbols left after all merges. Pairs of equal rank are merged leftmost first."""
    count, get_rank = len(symbols), ranks.get
    pair_ranks = list(map(get_rank, zip(symbols, symbols[1:])))
    heap = [
        rank << POSITION_BITS | pos
        for pos, rank in enumerate(pair_ranks)
        if rank is not None
    ]
    heapify(heap)
    # A sentinel symbol that never merges makes the linked list circular.
    symbols = [*symbols, TOMBSTONE]
    pair_ranks += (None, None)
    next_pos = list(range(1, count + 2))
    prev_pos = list(range(-1, count))
    while heap:
        rank, left = divmod(heappop(heap), 1 << POSITION_BITS)
        if pair_ranks[left] != rank:
            continue
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        merged = symbols[left] = symbols[left] + symbols[right]
        next_pos[left], prev_pos[after], pair_ranks[right] = after, left, None
        count -= 1
        rank = pair_ranks[before] = get_rank((symbols[before], merged))
        if rank is not None:
            heappush(heap, rank << POSITION_BITS | before)
        rank = pair_ranks[left] = get_rank((merged, symbols[after]))
        if rank is not None:
            heappush(heap, rank << POSITION_BITS | left)
    return count


class BoundedCache(dict):
    """A size-bounded cache that memoizes a function of strings, computing each result on first access."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self.function = function

    def __missing__(self, key: str) -> int:
        result = self.function(key)
        if len(key) <= MAX_CACHED_LENGTH:
            if len(self) >= REMEMBERED_STRINGS:
                self.clear()
            self[key] = result
        return result


class TokenCounter:
    """Counts tokens using the merges, normaliser, pre-tokenizer and special tokens of a ``tokenizers`` file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        ]
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError(
                f"Only byte-level BPE with a splitter and without {', '.join(unsupported)} is supported"
            )
        if any(
            token[option]
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip", "normalized"]
        ):
            raise ValueError(
                "Only added tokens that match exactly as they are written are supported"
            )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.word_counts, self.text_counts = BoundedCache(
            self.count_word
        ), BoundedCache(self.count_text)
        # If whitespace is only a delimiter, each distinct whitespace-separated segment needs to be counted only once.
        actual_words = self.words(" a  b\t.\n\x0b1\x0c\r.. ")
        expected_words = [
            word
            for segment in ["a", "b", ".", "1", ".."]
            for word in self.words(segment)
        ]
        self.ignores_space = actual_words == expected_words and all(
            len(token.split()) == 1 for token in special_tokens
        )

    def words(self, text: str) -> list[str]:
        return [word for word, _ in self.split(self.normalise(text))]

    def count_word(self, word: str) -> int:
        return count_bpe_tokens([*word[:-1], word[-1] + self.word_end], self.ranks)

    def count_text(self, text: str) -> int:
        """Return the token count of one text. Each special token counts as one."""
        segments = self.special.split(text)
        count = len(segments) - 1
        word_counts = self.word_counts
        for segment in segments:
            for word, _ in self.split(self.normalise(segment)):
                count += word_counts[word]
        return count

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in a binary array."""
        if not self.ignores_space:
            return np.array(
                [
                    self.count_text(text.decode(errors="replace"))
                    for text in texts.to_pylist()
                ],
                np.int64,
            )
        segments = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        encoded = segments.flatten().dictionary_encode()
        distinct_segments = encoded.dictionary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        cache = self.text_counts
        counts = np.array(
            [cache[segment.decode(errors="replace")] for segment in distinct_segments],
            np.int64,
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(counts[encoded.indices.to_numpy()])]
        )
        return np.diff(prefix_sums[segments.offsets.to_numpy()])


def with_token_count(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of token ids that the ``tokenizers`` package produces for the full ``text``.

    ``tokenizer_file`` is a byte-level BPE definition in JSON and only needs to be readable from the driver. No BOS/EOS
    tokens, truncation or padding are applied, and a special token inside a text counts as one token. A null or empty
    text has zero tokens, and invalid UTF-8 is counted as the replacement character. Each count depends only on the
    row's text, so duplicate rows and null ids are preserved and empty input gives empty output. An existing
    ``n_tokens`` column is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    # Fail fast on an unsupported tokenizer, before any task starts.
    TokenCounter(tokenizer_json)
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(broadcast_json.value)
        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count_texts(texts)
                        for _, texts in iter_text_slices(batch, SLICE_BYTES)
                    ]
                )
            )

    return docs.withColumn("n_tokens", count_tokens("text"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return with_token_count(docs, tokenizer_file).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )
