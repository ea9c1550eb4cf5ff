"""Scores documents with an n-gram language model stored in a log-frequency Bloom filter.

Counts are quantised to logarithmic levels, and an n-gram is inserted once for each level its count reaches. A lookup
probes successive levels until a membership test fails. The filter stores a few bits per n-gram rather than the n-grams
themselves, and false positives can only overestimate a count.

The model uses Witten-Bell smoothing: the more distinct successors a context has, the less weight its own counts get.
That number is not stored but estimated from the context's count by a power law fitted to the corpus's counts of counts.

All n-grams in the training text are counted into shards of bounded size. The filter of repeated n-grams, which serves
most probes, is broadcast. Singleton n-grams are the vast majority and grow linearly with the corpus, so their
single-level filter stays in the shards, along with the exact vocabulary. Each block of documents queries the shards for
keys that the broadcast filter cannot resolve. The query plan is the same at every scale.

Keys are shuffled in compressed messages, and each task partitions them into a bounded number of messages, using
multiple hops if needed. The number of shuffled rows therefore grows only linearly with the corpus.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from matchform.llm.text import hash_words, iter_text_slices
from matchform.sources.scratch import materialize_with_shuffle_cleanup

END_TOKEN = np.uint64(0x2545F4914F6CDD1D)
SMOOTHING_COUNT = 0.1

# The minimum count of each quantisation level, about a factor of 1.5 apart, and each level's representative count.
LEVEL_THRESHOLDS = np.unique(np.ceil(1.5 ** np.arange(90))).astype(np.int64)
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(LEVEL_THRESHOLDS[:-1] * (LEVEL_THRESHOLDS[1:] - 1.0))]
)
BITS_PER_ENTRY = 12
PROBE_BITS = 5

# The low bits of a key encode its n-gram length.
LENGTH_BITS = 8

# Bytes of text that a task counts or scores at a time.
COUNTING_BYTES = 1 << 21

# Blocks are scored in up to this many passes, so only part of the corpus is in shuffle files at a time.
MAX_SCORING_PASSES = 3
MIN_WAVE_BYTES = 1 << 26

TEXT_BYTES_PER_SHARD = 1 << 23
MIN_SHARDS = 64

BROADCAST_PARTS = 8

# Each routing hop partitions keys by at most this many additional bits.
HOP_BITS = 8

MESSAGE_SCHEMA = "address long, parcel binary"
SHARD_SCHEMA = (
    "shard long, bloom binary, singles binary, vocabulary binary, spectrum array<long>"
)
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, n_repeated long"

# Maps sorted keys to their quantisation levels in a filter.
Lookup = Callable[[np.ndarray], np.ndarray]


class NgramModel(NamedTuple):
    """Materialised ``shards``, partitioned by the top ``shard_bits`` of a key, and the training token and type counts.

    Each shard has a ``bloom`` filter for repeated n-grams, of at most ``largest_bloom`` bytes, and a ``singles`` filter
    for singletons. Its exact ``vocabulary`` feeds the baseline ``base_score``, not ``score``. ``successor_laws`` holds
    a power-law factor and exponent for each context length.
    """

    shards: DataFrame
    order: int
    shard_bits: int
    tokens: int
    types: int
    largest_bloom: int
    successor_laws: list[tuple[float, float]]


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress 64-bit integer columns, storing the row count, the first row and the bytes that vary across rows.

    Bytes of equal significance are grouped into byte planes.
    """
    table = np.array([column.astype(np.uint64, copy=False) for column in columns])
    first_row = table[:, 0].copy()
    diff_mask = np.bitwise_or.reduce(table ^ first_row[:, None], axis=1)
    planes = table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    header = np.array([table.shape[1], *first_row, *diff_mask], np.uint64)
    return header.tobytes() + zstandard.compress(
        planes[diff_mask.view(np.uint8).reshape(-1, 8) != 0].tobytes(), 1
    )


def decompress_columns(payload: bytes, num_columns: int) -> np.ndarray:
    """Decompress the output of ``compress_columns`` into an array with one row per original column."""
    header = np.frombuffer(payload, np.uint64, 1 + 2 * num_columns)
    num_rows, (first_row, diff_mask) = int(header[0]), header[1:].reshape(
        2, num_columns
    )
    table = first_row[:, None].repeat(num_rows, axis=1)
    planes = np.frombuffer(
        zstandard.decompress(payload[header.nbytes :]), np.uint8
    ).reshape(-1, num_rows)
    for byte_index, plane in zip(
        np.flatnonzero(diff_mask.view(np.uint8)).tolist(), planes
    ):
        table[byte_index // 8].view(np.uint8)[byte_index % 8 :: 8] = plane
    return table


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_ngram_keys(
    texts: pa.Array, order: int, shard_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams of every length ending at each token, and each text's starting token offset.

    Token keys are odd and 64 bits wide. Longer n-grams have even keys with 32 hash bits beyond the shard prefix, so
    collisions are far rarer than filter false positives. The end token also marks the start of a text, and n-grams
    that would extend before it get key 0.
    """
    hashes, row_indices = hash_words(texts)
    lengths = np.bincount(row_indices, minlength=len(texts)) + 1
    starts = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - starts.repeat(lengths)
    keys = np.full((order, len(positions)), END_TOKEN)
    keys[0, np.arange(len(hashes)) + row_indices] = hashes | 1
    unused_bits = max(32 - shard_bits, LENGTH_BITS)
    ngram_hashes = keys[0]
    for lag in range(1, order):
        ngram_hashes = splitmix64(
            np.roll(ngram_hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + keys[0]
        )
        keys[lag] = np.where(
            positions >= lag - 1,
            ngram_hashes >> unused_bits << unused_bits | np.uint64(2 * lag),
            0,
        )
    return keys, starts


def iter_key_ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Group sorted keys by their top ``bits`` bits, yielding each prefix and its slice of the keys."""
    prefixes = keys >> 1 >> (63 - bits)
    bounds = [
        0,
        *(np.flatnonzero(prefixes[1:] != prefixes[:-1]) + 1).tolist(),
        len(keys),
    ]
    return (
        (int(prefixes[start]), slice(start, stop))
        for start, stop in zip(bounds, bounds[1:])
        if start < stop
    )


def encode_messages(columns: Iterable[np.ndarray], bits: int) -> pa.RecordBatch:
    """Encode columns as ``MESSAGE_SCHEMA`` rows addressed by the top bits of the first column, which must be sorted."""
    columns = list(columns)
    payloads = {
        prefix: compress_columns(*(col[rows] for col in columns))
        for prefix, rows in iter_key_ranges(columns[0], bits)
    }
    return pa.record_batch(
        {
            "address": pa.array(payloads, pa.int64()),
            "parcel": pa.array(payloads.values(), pa.binary()),
        }
    )


def decode_messages(payloads: pa.Array, num_columns: int, by: int = 0) -> np.ndarray:
    """Decompress and concatenate message payloads, then stable-sort the rows by the column at index ``by``."""
    table = np.hstack(
        [decompress_columns(payload, num_columns) for payload in payloads.to_pylist()]
    )
    return table.take(np.argsort(table[by], kind="stable"), axis=1)


def route_messages(
    messages: DataFrame, num_columns: int, bits: int, salt_factor: int = 1
) -> DataFrame:
    """Repartition messages with first-hop addresses, hop by hop, until their addresses use all ``bits`` prefix bits.

    Each address is salted across ``salt_factor`` times as many groups as there are final addresses under it.
    """

    def reroute(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                encode_messages(
                    decode_messages(group["parcel"], num_columns),
                    group["bits"][0].as_py(),
                )
            ]
        )

    for routed_bits in range(HOP_BITS, bits, HOP_BITS):
        salt = crc32("parcel") % (salt_factor << (bits - routed_bits))
        salted = messages.withColumns(
            {"lane": salt, "bits": lit(min(routed_bits + HOP_BITS, bits))}
        )
        messages = salted.groupBy("address", "lane").applyInArrow(
            reroute, MESSAGE_SCHEMA
        )
    return messages


def compute_bloom_bits(
    keys: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the 64-bit filter word and the bit mask for each key at the given level."""
    hashes = splitmix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    masks = np.zeros_like(hashes)
    for probe in range(PROBE_BITS):
        masks |= np.uint64(1) << ((hashes >> (6 * probe)) & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks


def build_bloom_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a Bloom filter, inserting each key once for every level its count reaches."""
    levels = np.searchsorted(LEVEL_THRESHOLDS, counts, side="right")
    bloom = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(bloom, *compute_bloom_bits(keys, level, len(bloom)))
    return bloom


class ShardTables(NamedTuple):
    """In-memory lookup tables for consecutive shards: concatenated Bloom filters and exact token counts."""

    first_shard: int
    bloom_starts: np.ndarray
    bloom: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    def look_up(
        self, keys: np.ndarray, shard_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's quantisation level in the filter, and the exact count of each token."""
        shard_indices = (keys >> 1 >> (63 - shard_bits)).view(
            np.int64
        ) - self.first_shard
        starts, sizes = (
            self.bloom_starts[shard_indices],
            np.diff(self.bloom_starts)[shard_indices],
        )
        levels, exact_counts = np.zeros((2, len(keys)), np.int64)
        active, probe_keys, level = np.arange(len(keys)), keys, 0
        while len(active) and level < len(LEVEL_THRESHOLDS) - 1:
            word_indices, masks = compute_bloom_bits(probe_keys, level, sizes)
            hits = np.flatnonzero(
                self.bloom.take(starts + word_indices) & masks == masks
            )
            active, probe_keys, starts, sizes = (
                column.take(hits) for column in (active, probe_keys, starts, sizes)
            )
            level += 1
            levels[active] = level
        if len(self.tokens):
            token_indices = np.flatnonzero(keys & 1)
            offsets = np.minimum(
                np.searchsorted(self.tokens, keys[token_indices]), len(self.tokens) - 1
            )
            exact_counts[token_indices] = np.where(
                self.tokens[offsets] == keys[token_indices], self.counts[offsets], 0
            )
        return levels, exact_counts


def load_shard_tables(
    rows: Iterable[tuple[int, bytes, bytes]], shards: range
) -> ShardTables:
    """Combine (shard, filter, vocabulary) rows into ``ShardTables``. Missing shards are treated as empty."""
    entries = {shard: (bloom, vocabulary) for shard, bloom, vocabulary in rows}
    blooms, vocabularies = zip(
        *(entries.get(shard, (bytes(8), b"")) for shard in shards)
    )
    tokens, counts = map(
        np.concatenate,
        zip(*(np.frombuffer(part, np.uint64).reshape(2, -1) for part in vocabularies)),
    )
    bloom_starts = np.cumsum([0, *map(len, blooms)]) // 8
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return ShardTables(
        shards.start,
        bloom_starts,
        np.frombuffer(b"".join(blooms), np.uint64),
        tokens,
        counts,
    )


def compute_count_spectrum(
    keys: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    """Return the number of distinct n-grams and the sum of their counts, by length and quantisation level."""
    lengths = np.where(keys & 1, 0, (keys & (1 << LENGTH_BITS) - 1) >> 1).astype(
        np.int64
    )
    bins = (
        lengths * len(LEVEL_THRESHOLDS)
        + np.searchsorted(LEVEL_THRESHOLDS, counts, side="right")
        - 1
    )
    spectrum = [
        np.bincount(bins, weights, order * len(LEVEL_THRESHOLDS))
        for weights in (None, counts)
    ]
    return np.array(spectrum, np.int64).reshape(2, order, -1)


def witten_bell_weight(
    context_counts: np.ndarray, power_law: tuple[float, float]
) -> np.ndarray:
    """Return each context's interpolation weight: count / (count + estimated distinct successors)."""
    factor, exponent = power_law
    return context_counts / (
        context_counts + factor * np.maximum(context_counts, 1) ** exponent
    )


def fit_heaps_law(
    context_spectrum: np.ndarray, ngram_spectrum: np.ndarray
) -> tuple[float, float]:
    """Fit the power-law factor and exponent that estimate a context's number of distinct successors from its count.

    The Heaps exponent is chosen so that successors across all contexts sum to the number of distinct n-grams. The
    factor is a Good-Turing estimate: the leave-one-out expected number of unseen n-grams equals the singleton count.
    One is added to that count so that unseen n-grams never get zero probability.
    """

    def find_root(residual: Callable[[float], float], low: float, high: float) -> float:
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (mid, high) if residual(mid) < 0 else (low, mid)
        return mid

    num_contexts, totals = context_spectrum[:, context_spectrum[0] > 0]
    counts, (num_ngrams, _) = totals / num_contexts, ngram_spectrum
    exponent = find_root(
        lambda power: num_contexts @ counts**power - num_ngrams.sum(), 0, 1
    )
    num_unseen = num_ngrams[0] + 1
    log_factor = find_root(
        lambda x: totals @ (1 - witten_bell_weight(counts - 1, (math.exp(x), exponent)))
        - num_unseen,
        -30,
        30,
    )
    return math.exp(log_factor), exponent


def fit_ngram_model(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens and write the model to the shared checkpoint directory.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased and one end token appended. Tokens are identified by
    a 63-bit hash. Null text is treated as empty, duplicate rows are each counted, and other columns are ignored.
    """
    if not 1 <= order <= 1 << (LENGTH_BITS - 1):
        raise ValueError(f"order must be from 1 to {1 << (LENGTH_BITS - 1)}")
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Sharding depends only on the data, so the filter has the same false positives on every cluster.
    shard_bits = math.ceil(
        math.log2(max(text_bytes / TEXT_BYTES_PER_SHARD, MIN_SHARDS))
    )

    # Pre-aggregate so that each n-gram is emitted once per text slice, however frequent it is.
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], COUNTING_BYTES):
                keys, _ = compute_ngram_keys(texts, order, shard_bits)
                yield encode_messages(
                    np.unique(keys[keys != 0], return_counts=True),
                    min(shard_bits, HOP_BITS),
                )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.uint64)
        for batch in batches:
            keys, counts = np.hstack(
                [
                    [keys, counts],
                    *(
                        decompress_columns(part, 2)
                        for part in batch["parcel"].to_pylist()
                    ),
                ]
            )
            sort_indices = np.argsort(keys)
            keys = keys[sort_indices]
            group_starts = np.flatnonzero(
                np.concatenate([[True], keys[1:] != keys[:-1]])
            )
            keys = keys[group_starts]
            counts = np.add.reduceat(counts[sort_indices], group_starts)
        is_token = keys & 1 == 1
        is_singleton = counts == 1
        counts = counts.view(np.int64)
        yield pa.record_batch(
            {
                "shard": batch["address"][:1],
                "bloom": [
                    build_bloom_filter(
                        keys[~is_singleton], counts[~is_singleton]
                    ).tobytes()
                ],
                "singles": [
                    build_bloom_filter(
                        keys[is_singleton], counts[is_singleton]
                    ).tobytes()
                ],
                "vocabulary": [keys[is_token].tobytes() + counts[is_token].tobytes()],
                "spectrum": [compute_count_spectrum(keys, counts, order).ravel()],
            }
        )

    subtotals = route_messages(
        docs.select("text").mapInArrow(count_ngrams, MESSAGE_SCHEMA), 2, shard_bits
    )
    num_partitions = min(
        1 << shard_bits, 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = subtotals.withColumn(
        "number", F.col("address").cast("int")
    ).repartitionById(num_partitions, "number")
    shards = materialize_with_shuffle_cleanup(
        sharded.groupBy("number").applyInArrow(build_shard, SHARD_SCHEMA), "ngram-model"
    )

    spectrum = np.zeros((2, order, len(LEVEL_THRESHOLDS)), np.int64)
    for index, total in (
        shards.select(posexplode("spectrum")).groupBy("pos").sum("col").collect()
    ):
        spectrum.flat[index] = total
    successor_laws = [
        fit_heaps_law(spectrum[:, lag - 1], spectrum[:, lag]) for lag in range(1, order)
    ]
    num_types, num_tokens = spectrum[:, 0].sum(axis=1).tolist()
    max_bloom_bytes = shards.agg(F.max(length("bloom"))).first()[0] or 8
    return NgramModel(
        shards,
        order,
        shard_bits,
        num_tokens,
        num_types,
        max_bloom_bytes,
        successor_laws,
    )


def zero_singleton_levels(levels: np.ndarray) -> np.ndarray:
    """Reset level 1 to 0. Repeated n-grams reach at least level 2, so level 1 in their filter is a false positive."""
    return np.where(levels > 1, levels, 0)


def broadcast_bloom_filter(model: NgramModel, shards: int) -> Lookup:
    """Broadcast the repeated n-gram filters of the first ``shards`` shards, in chunks to limit driver memory use."""
    sc = model.shards.sparkSession.sparkContext
    shard_bits = model.shard_bits
    broadcasts = []
    chunk_size = math.ceil(shards / BROADCAST_PARTS) or 1
    for start in range(0, shards, chunk_size):
        chunk = range(start, min(start + chunk_size, shards))
        rows = model.shards.filter(F.col("shard").between(chunk[0], chunk[-1])).select(
            "shard", "bloom", lit(b"")
        )
        broadcasts.append(
            (chunk, sc.broadcast(tuple(load_shard_tables(rows.collect(), chunk))))
        )

    def look_up_levels(keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.int64)
        shard_ids = (keys >> 1 >> (63 - shard_bits)).view(np.int64)
        for chunk, broadcast in broadcasts:
            key_range = slice(*np.searchsorted(shard_ids, [chunk.start, chunk.stop]))
            levels[key_range] = ShardTables(*broadcast.value).look_up(
                keys[key_range], shard_bits
            )[0]
        return zero_singleton_levels(levels)

    return look_up_levels


def text_scores(
    keys: np.ndarray,
    starts: np.ndarray,
    ngram_levels: np.ndarray,
    exact_counts: np.ndarray,
    model: NgramModel,
) -> dict[str, np.ndarray]:
    """Compute the ``SCORE_SCHEMA`` metrics from the quantisation levels of all keys and the exact token counts.

    Each n-gram order is interpolated with the probability from the next lower order.
    """
    total = model.tokens + SMOOTHING_COUNT * (model.types + 1)
    levels = ngram_levels[0]
    probabilities = np.minimum((LEVEL_COUNTS[levels] + SMOOTHING_COUNT) / total, 1)
    for lag, power_law in enumerate(model.successor_laws, start=1):
        context_levels = np.where(keys[lag] != 0, np.roll(levels, 1), 0)
        # An n-gram cannot be more frequent than its prefix or suffix. Capping it removes most false positives.
        levels = np.minimum(np.minimum(context_levels, levels), ngram_levels[lag])
        frequencies = LEVEL_COUNTS[levels] / np.maximum(LEVEL_COUNTS, 1)[context_levels]
        probabilities += witten_bell_weight(LEVEL_COUNTS, power_law)[context_levels] * (
            frequencies - probabilities
        )
    return {
        "n_tokens": np.diff(starts, append=len(exact_counts)),
        "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((exact_counts + SMOOTHING_COUNT) / total), starts
        ),
        "score": np.add.reduceat(np.log10(probabilities), starts),
        "n_repeated": np.add.reduceat(levels > 1, starts, dtype=np.int64),
    }


def run_scoring_pass(
    texts: DataFrame, text_bytes: float, model: NgramModel, near: Lookup
) -> DataFrame:
    """Score document blocks with the broadcast filter ``near``, querying the shards for tokens and filter misses.

    Responses omit their keys. A block's keys for each shard stay contiguous and ordered throughout the round trip, so
    the responses, sorted by shard, align with the block's sorted requests.
    """
    shards = model.shards.select("shard", "bloom", "singles", "vocabulary")
    model_params = model._replace(shards=None)
    order, shard_bits = model.order, model.shard_bits
    block_bits = math.ceil(math.log2(max(text_bytes / COUNTING_BYTES, 2)))
    # Replicate the shards so that no replica serves more keys than it was built from.
    num_replicas = math.ceil(text_bytes / (TEXT_BYTES_PER_SHARD << shard_bits))

    def compute_block_keys(block_docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return compute_ngram_keys(
            block_docs["text"].cast(pa.large_binary()).fill_null(b"").combine_chunks(),
            order,
            shard_bits,
        )

    def needs_shard_lookup(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return (levels == 0) | (keys & 1 == 1)

    def build_requests(block_docs: pa.Table) -> pa.Table:
        keys, _ = np.unique(compute_block_keys(block_docs)[0], return_counts=True)
        keys = keys[needs_shard_lookup(keys, near(keys))]
        reply_to = np.full(
            len(keys), block_docs["block"][0].as_py() << (64 - block_bits), np.uint64
        )
        return pa.Table.from_batches(
            [encode_messages([keys, reply_to], min(shard_bits, HOP_BITS))]
        )

    def serve_requests(
        group_key: tuple[pa.Scalar, ...], requests: pa.Table, shard_rows: pa.Table
    ) -> pa.Table:
        if not len(requests):
            return requests.select(["address", "parcel"])
        shard, (keys, reply_to) = group_key[0].as_py(), decode_messages(
            requests["parcel"], 2, by=1
        )
        rows = shard_rows.to_pylist()
        shard_range = range(shard, shard + 1)
        singletons = load_shard_tables(
            [(shard, row["singles"], row["vocabulary"]) for row in rows], shard_range
        )
        levels, counts = singletons.look_up(keys, shard_bits)
        levels = np.minimum(levels, 1)
        if repeated := [(shard, row["bloom"], b"") for row in rows if row["bloom"]]:
            levels = np.maximum(
                levels,
                zero_singleton_levels(
                    load_shard_tables(repeated, shard_range).look_up(keys, shard_bits)[
                        0
                    ]
                ),
            )
        return pa.Table.from_batches(
            [
                encode_messages(
                    [reply_to | np.uint64(shard), levels, counts],
                    min(block_bits, HOP_BITS),
                )
            ]
        )

    def score_block(block_docs: pa.Table, responses: pa.Table) -> pa.Table:
        keys, starts = compute_block_keys(block_docs)
        unique_keys, inverse = np.unique(keys.ravel(), return_inverse=True)
        levels = near(unique_keys)
        exact_counts = np.zeros(len(unique_keys), np.int64)
        request_indices = np.flatnonzero(needs_shard_lookup(unique_keys, levels))
        _, shard_levels, exact_counts[request_indices] = decode_messages(
            responses["parcel"], 3
        ).view(np.int64)
        levels[request_indices] = np.maximum(levels[request_indices], shard_levels)
        inverse = inverse.reshape(keys.shape)
        scores = text_scores(
            keys, starts, levels[inverse], exact_counts[inverse[0]], model_params
        )
        return pa.table({"doc_id": block_docs["doc_id"], **scores})

    # Building requests and scoring reuse the same shuffle of the texts.
    block_id = pmod(xxhash64("doc_id", "text"), lit(1 << block_bits))
    blocks = texts.withColumn("block", block_id).repartition("block").groupBy("block")
    requests = route_messages(
        blocks.applyInArrow(build_requests, MESSAGE_SCHEMA), 2, shard_bits, num_replicas
    )
    shard_replicas = shards.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1).cast("long")))
    )
    by_shard = requests.withColumn("copy", crc32("parcel") % num_replicas).groupBy(
        "address", "copy"
    )
    responses = by_shard.cogroup(shard_replicas.groupBy("shard", "copy")).applyInArrow(
        serve_requests, MESSAGE_SCHEMA
    )
    by_block = route_messages(responses, 3, block_bits).groupBy("address")
    return materialize_with_shuffle_cleanup(
        blocks.cogroup(by_block).applyInArrow(score_block, SCORE_SCHEMA), "text-scores"
    )


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``n_repeated`` for each input row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is a unigram baseline from exact token
    counts with add-0.1 smoothing. ``n_known`` counts the tokens seen in training, and ``n_repeated`` those that end a
    highest-order n-gram seen at least twice. Null or empty text is scored as just the end token. Duplicate rows and
    null ids are preserved, and other columns are ignored. A model fitted on no rows scores all texts 0.

    Repeated n-gram filters are broadcast for as many shards as fit in ``max_broadcast_bytes``. The rest are probed
    through shard lookups, so the limit never changes a score.
    """
    num_broadcast = min(
        max_broadcast_bytes // model.largest_bloom, 1 << model.shard_bits
    )
    lookup = broadcast_bloom_filter(model, num_broadcast)
    remote_model = model._replace(
        shards=model.shards.withColumn(
            "bloom", when(F.col("shard") >= num_broadcast, F.col("bloom"))
        )
    )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    text_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 1
    )
    num_passes = min(math.ceil(text_bytes / MIN_WAVE_BYTES), MAX_SCORING_PASSES)
    splits = (
        texts.filter(pmod(F.hash("doc_id", "text"), lit(num_passes)) == i)
        for i in range(num_passes)
    )
    return functools.reduce(
        DataFrame.union,
        (
            run_scoring_pass(df, text_bytes / num_passes, remote_model, lookup)
            for df in splits
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 10% of the documents held out.

    Training documents score far higher than they would if unseen, so compare ``perplexity`` only within the held-out
    split or within the training split. ``repeated_share`` is the fraction of a document's trigrams seen more than once
    in training, which is close to 1 for a duplicated document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = fit_ngram_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        (F.col("n_repeated") / F.col("n_tokens")).alias("repeated_share"),
    )
