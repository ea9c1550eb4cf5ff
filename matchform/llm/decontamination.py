"""Finds exact and fuzzy matches of benchmark items in documents using CGK embedding and bit-sampling LSH.

The CGK embedding is a random walk over a string. Each step emits the current byte, and a random bit determined by the
step and that byte decides whether to advance. Two walks misaligned by an insertion quickly realign, so a small edit
distance maps to a small Hamming distance. Sampling a few positions of the embedding gives an LSH key that an item and
an edited copy often share, and walks are added until the collision probability reaches the target recall. Every
candidate is then verified by exact edit distance, so there are no false positives.

An inverted index over the whole benchmark selects the window-item pairs to embed. It splits each item into more n-grams
than the allowed edits can alter, so it adds no false negatives, and needs one lookup per byte of text regardless of the
number of items. Items too short to distinguish fuzzy matches from chance are matched exactly, in one pass, by an
Aho-Corasick automaton. The corpus is scanned once, without a shuffle.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from matchform.llm.lineage import DOCUMENT_KEY, exclude_documents
from matchform.llm.text import iter_text_slices
from matchform.sources.scratch import new_scratch_dir

# Document windows start at every eighth byte and items are embedded at eight shifts, so one pair always aligns.
STRIDE = 8
# Items whose lengths are within this factor share a window width.
BAND_RATIO = 1.25
# Walks diverge on longer strings, so longer items are indexed as equal segments. At least one segment has no more than
# its proportional share of the edits, and matching it locates the full item.
MAX_SEGMENT_BYTES = 400
# Shorter items use exact matching only.
MIN_FUZZY_MATCH_BYTES = 32

KEYS_PER_WALK = 8
SAMPLES_PER_KEY = 8
MAX_WALKS = 512
CALIBRATION_COPIES = 200
WALKS_PER_BATCH = 1 << 14
WINDOWS_PER_BATCH = 1024
KEY_CACHE_BYTES = 1 << 25

# Index this many more n-grams per segment than its allowed edits. N-grams are short enough to leave extras to pick from.
MIN_INTACT_NGRAMS = 3
NGRAM_SELECTION_RATIO = 1.05
SHORT_NGRAM_LENGTH = 4
SHORT_NGRAM_BITS = 12
HITS_PER_BATCH = 1 << 21
POSITION_BITS = 40

# Broadcast size limits for one corpus scan. Only larger benchmarks need additional scans.
BLOCK_ITEMS = 500_000
BLOCK_BYTES = 1 << 24

LEAK_COLUMNS = [*DOCUMENT_KEY, "item_id", "item_bytes", "edit_distance"]


class ItemSegment(NamedTuple):
    """A segment of a benchmark item: its ``text``, the ``item`` index, and its byte ``offset`` within the item."""

    text: bytes
    item: int
    offset: int


def normalise(text: bytes) -> bytes:
    """Lowercase and trim the text, and collapse each run of whitespace to a single space."""
    return " ".join(text.decode(errors="replace").lower().split()).encode()


def hash_ngrams(data: bytes, length: int) -> np.ndarray:
    """Return a collision-free, well-distributed hash of the ``length``-byte n-gram at each position."""
    hashes = (
        np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        << (64 - 8 * length)
        >> (64 - 8 * length)
    )
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def hash_short_ngrams(data: bytes) -> np.ndarray:
    return (hash_ngrams(data, SHORT_NGRAM_LENGTH) >> (64 - SHORT_NGRAM_BITS)).astype(
        np.uint16
    )


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(count)`` for each count."""
    return np.arange(counts.sum()) - (np.cumsum(counts) - counts).repeat(counts)


class NgramIndex:
    """Sorted inverted index from n-grams of a fixed ``length`` to their segments and offsets.

    Only the ``wanted`` rarest n-grams of each segment are indexed, ranked by frequency across the whole ``benchmark``.
    """

    def __init__(
        self, length: int, parts: dict[int, bytes], wanted: np.ndarray, benchmark: bytes
    ) -> None:
        sizes = np.array(list(map(len, parts.values())))
        counts = sizes // length
        part_ids = np.array(list(parts)).repeat(counts)
        offsets = concat_ranges(counts) * length
        ngrams = hash_ngrams(b"".join(parts.values()), length)[
            (np.cumsum(sizes) - sizes).repeat(counts) + offsets
        ]
        shift = 64 - min(len(benchmark).bit_length() + 1, 22)
        frequencies = np.bincount(
            (hash_ngrams(benchmark, length) >> shift).view(np.int64)
        )[ngrams >> shift]
        selected = np.lexsort([frequencies, part_ids])[
            concat_ranges(counts) < wanted[part_ids]
        ]
        order = selected[np.argsort(ngrams[selected])]
        self.length = length
        self.parts = part_ids[order]
        self.offsets = offsets[order].astype(np.int16)
        self.grams, self.starts, self.counts = np.unique(
            ngrams[order], return_index=True, return_counts=True
        )
        # A lookup table on the top hash bits filters out most positions before the binary search.
        self.shift = 64 - min(len(self.grams).bit_length() + 6, 25)
        self.is_known = np.zeros(1 << (64 - self.shift), bool)
        self.is_known[self.grams >> self.shift] = True

    def diagonals(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the segment and implied start of each n-gram hit, as sorted batches of ``part_id << 40 | position``.

        Batches overlap by more than the length of a match, so at least one batch contains all of a match's n-grams.
        """
        ngrams = hash_ngrams(text, self.length)
        positions = np.flatnonzero(
            self.is_known.take((ngrams >> self.shift).view(np.int64))
        )
        # Look up n-grams in sorted order to keep the index in the CPU cache.
        order = np.argsort(ngrams[positions])
        entries = np.empty(len(positions), np.int64)
        entries[order] = np.searchsorted(self.grams, ngrams[positions[order]])
        is_match = self.grams.take(entries, mode="clip") == ngrams[positions]
        positions = positions[is_match]
        entries = entries[is_match]
        cumulative_hits = np.cumsum(self.counts[entries])
        start = 0
        while start < len(positions):
            next_start = int(
                np.searchsorted(
                    cumulative_hits, cumulative_hits[start] + HITS_PER_BATCH
                )
            )
            next_start = max(
                next_start,
                int(
                    np.searchsorted(positions, positions[start] + 2 * MAX_SEGMENT_BYTES)
                ),
            )
            batch = slice(
                start,
                int(
                    np.searchsorted(
                        positions, positions[next_start - 1] + 2 * MAX_SEGMENT_BYTES
                    )
                ),
            )
            counts = self.counts[entries[batch]]
            hits = self.starts[entries[batch]].repeat(counts) + concat_ranges(counts)
            part_starts = (
                positions[batch].repeat(counts) - self.offsets[hits] + MAX_SEGMENT_BYTES
            )
            yield np.sort(self.parts[hits] << POSITION_BITS | part_starts)
            start = next_start


class CGKEmbedding:
    """Independent CGK random walks over fixed-width windows, each with its own sample positions for LSH keys."""

    def __init__(self, width: int, n_walks: int, seed: int) -> None:
        rng = np.random.default_rng([seed, width])
        # A walk advances every second step on average, so 2 * width steps cover roughly the whole window.
        self.width = width
        self.walks = n_walks
        self.steps = 2 * width
        self.coins = rng.integers(
            1 << 32, size=(self.steps, n_walks, 1), dtype=np.uint32
        )
        self.places = rng.integers(
            self.steps, size=(SAMPLES_PER_KEY, KEYS_PER_WALK, n_walks)
        )
        self.multipliers = rng.integers(
            1 << 64, size=(*self.places.shape, 1), dtype=np.uint64
        )

    def keys(self, windows: list[bytes]) -> np.ndarray:
        """Return one row of LSH keys per window. Short windows are zero-padded."""
        batches = []
        batch_size = max(
            WALKS_PER_BATCH // self.walks // math.ceil(self.width / 512), 1
        )
        for start in range(0, len(windows), batch_size):
            batch = windows[start : start + batch_size]
            data = np.frombuffer(
                b"".join(text[: self.width].ljust(self.steps, b"\0") for text in batch),
                np.uint8,
            )
            cursors = np.tile(np.arange(len(batch)) * self.steps, (self.walks, 1))
            embedded = np.empty((self.steps, *cursors.shape), np.uint8)
            for step, coefficients in enumerate(self.coins):
                embedded[step] = data.take(cursors)
                cursors += (embedded[step] * coefficients) >> 31
            samples = embedded[self.places, np.arange(self.walks)]
            batches.append(
                (samples * self.multipliers).sum(axis=0).reshape(-1, len(batch)).T
            )
        return np.concatenate(batches)


def apply_random_edits(text: bytes, n_edits: int, rng: np.random.Generator) -> bytes:
    """Apply ``n_edits`` substitutions, insertions or deletions at random positions in the text."""
    edited = bytearray(text)
    for edit_type, position, source in rng.integers(
        [3, len(text), len(text)], size=(n_edits, 3)
    ).tolist():
        edited[position : position + (edit_type != 1)] = (
            b"" if edit_type == 2 else text[source : source + 1]
        )
    return bytes(edited)


def calibrate_embedding(
    items: list[bytes], max_edit_rate: float, target_recall: float, seed: int
) -> CGKEmbedding:
    """Return an embedding with enough walks to reach ``target_recall`` on simulated copies at the maximum edit rate."""
    rng = np.random.default_rng(seed)
    width = min(map(len, items)) - STRIDE + 1
    originals = items[:: math.ceil(len(items) / 5)]
    sources = rng.integers(len(originals), size=CALIBRATION_COPIES)
    copies = [
        apply_random_edits(
            originals[source], int(max_edit_rate * len(originals[source])), rng
        )[i % STRIDE :]
        for i, source in enumerate(sources)
    ]
    n_walks = 8
    while n_walks <= MAX_WALKS:
        embedding = CGKEmbedding(width, n_walks, seed)
        keys = embedding.keys(
            copies + [item[shift:] for item in originals for shift in range(STRIDE)]
        )
        copy_keys = keys[: len(copies), None]
        item_keys = keys[len(copies) :].reshape(len(originals), STRIDE, -1)
        if (copy_keys == item_keys[sources]).any(axis=(1, 2)).mean() >= target_recall:
            return embedding
        n_walks += n_walks // 2
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {target_recall}; lower it or max_edit_rate"
    )


def split_items(items: list[bytes]) -> list[ItemSegment]:
    """Split the items eligible for fuzzy matching into segments, sorted by length."""
    parts = []
    for item_idx, item in enumerate(items):
        if len(item) >= MIN_FUZZY_MATCH_BYTES:
            n_parts = math.ceil(len(item) / MAX_SEGMENT_BYTES)
            boundaries = [len(item) * i // n_parts for i in range(n_parts + 1)]
            parts += [
                ItemSegment(item[start:stop], item_idx, start)
                for start, stop in itertools.pairwise(boundaries)
            ]
    return sorted(parts, key=lambda part: (len(part.text), part))


def get_length_band(part: ItemSegment) -> int:
    return int(math.log(len(part.text), BAND_RATIO))


def calibrate_bands(
    parts: list[ItemSegment], max_edit_rate: float, target_recall: float, seed: int
) -> dict[int, tuple]:
    """Return the calibrated window width and number of walks for each length band."""
    embeddings = {
        band: calibrate_embedding(
            [part.text for part in band_parts], max_edit_rate, target_recall, seed
        )
        for band, band_parts in itertools.groupby(parts, get_length_band)
    }
    return {
        band: (embedding.width, embedding.walks)
        for band, embedding in embeddings.items()
    }


class LeakSearcher:
    """Per-task indexes and embeddings for matching a block of normalised benchmark items against texts."""

    def __init__(
        self,
        items: list[bytes],
        bands: dict[int, tuple],
        max_edit_rate: float,
        seed: int,
    ) -> None:
        self.items = items
        self.parts = split_items(items)
        self.max_edit_rate = max_edit_rate
        self.bands = np.array([get_length_band(part) for part in self.parts], np.int64)
        self.embeddings = {
            band: CGKEmbedding(width, n_walks, seed)
            for band, (width, n_walks) in bands.items()
        }
        self.part_keys: dict[int, np.ndarray] = {}

        sizes = self.sizes = np.array([len(part.text) for part in self.parts], np.int64)
        self.edits = (max_edit_rate * sizes).astype(np.int64)
        ngrams_per_part = self.edits + MIN_INTACT_NGRAMS
        lengths = np.clip(
            (sizes / ngrams_per_part / NGRAM_SELECTION_RATIO).astype(np.int64), 1, 8
        )
        benchmark = b"".join(part.text for part in self.parts)
        self.short_grams = hash_short_ngrams(benchmark)
        self.part_starts = np.cumsum(sizes) - sizes
        self.indexes = []
        for length in np.unique(lengths).tolist():
            texts = {
                part_id: self.parts[part_id].text
                for part_id in np.flatnonzero(lengths == length).tolist()
            }
            self.indexes.append(NgramIndex(length, texts, ngrams_per_part, benchmark))

        # Latin-1 maps each byte to exactly one character.
        self.short_items = ahocorasick.Automaton()
        for item_idx, item in enumerate(items):
            if len(item) < MIN_FUZZY_MATCH_BYTES:
                self.short_items.add_word(item.decode("latin-1"), item_idx)
        self.short_items.make_automaton()

    def resembles(self, short_ngrams: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Apply a q-gram count filter: check that the text around each hit shares enough n-grams with its segment.

        An edit alters at most ``SHORT_NGRAM_LENGTH`` short n-grams. This filter is too slow to run on every window, but
        much faster than CGK embedding.
        """
        parts = hits >> POSITION_BITS
        starts = (hits & ((1 << POSITION_BITS) - 1)) - MAX_SEGMENT_BYTES
        rows = np.arange(len(hits))
        max_edits = self.edits[parts]
        counts = self.sizes[parts] - SHORT_NGRAM_LENGTH + 1
        window_sizes = counts + 2 * max_edits + STRIDE
        present = np.zeros((len(hits), 1 << SHORT_NGRAM_BITS), bool)
        positions = (starts - max_edits).repeat(window_sizes) + concat_ranges(
            window_sizes
        )
        present[
            rows.repeat(window_sizes), short_ngrams.take(positions, mode="clip")
        ] = True
        is_match = present[
            rows.repeat(counts),
            self.short_grams[
                self.part_starts[parts].repeat(counts) + concat_ranges(counts)
            ],
        ]
        return (
            np.bincount(rows.repeat(counts), is_match, len(hits))
            >= counts - SHORT_NGRAM_LENGTH * max_edits
        )

    def named_windows(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the segment ids and start offsets of candidate windows that pass the n-gram filters.

        An edit alters at most one indexed n-gram and shifts subsequent ones by at most one byte.
        """
        short_ngrams = hash_short_ngrams(text)
        for index in self.indexes:
            for hits in index.diagonals(text):
                run_starts = hits[: max(len(hits) - MIN_INTACT_NGRAMS + 1, 0)]
                selected = np.flatnonzero(
                    hits[MIN_INTACT_NGRAMS - 1 :] - run_starts
                    <= self.edits[run_starts >> POSITION_BITS]
                )
                strides = np.unique(hits[selected] // STRIDE)
                batches = np.array_split(strides, len(strides) // WINDOWS_PER_BATCH + 1)
                strides = np.concatenate(
                    [
                        batch[self.resembles(short_ngrams, batch * STRIDE)]
                        for batch in batches
                    ]
                )
                radius = self.edits[strides * STRIDE >> POSITION_BITS] // STRIDE + 2
                windows = STRIDE * np.unique(
                    (strides - radius).repeat(2 * radius + 1)
                    + concat_ranges(2 * radius + 1)
                )
                # Near the start of the text, a segment's first windows underflow into the previous segment's range.
                parts = windows >> POSITION_BITS
                starts = (windows & ((1 << POSITION_BITS) - 1)) - MAX_SEGMENT_BYTES
                in_bounds = (starts >= 0) & (starts < len(text))
                yield parts[in_bounds], starts[in_bounds]

    def keys_of(self, parts: list[int], embedding: CGKEmbedding) -> np.ndarray:
        """Return the LSH keys at every shift for segments of one length band. Keys are computed lazily and cached."""
        if (
            len(self.part_keys) * STRIDE * KEYS_PER_WALK * embedding.walks * 8
            > KEY_CACHE_BYTES
        ):
            self.part_keys.clear()
        if uncached := [part for part in parts if part not in self.part_keys]:
            keys = embedding.keys(
                [
                    self.parts[part].text[shift:]
                    for part in uncached
                    for shift in range(STRIDE)
                ]
            )
            self.part_keys |= zip(uncached, keys.reshape(len(uncached), STRIDE, -1))
        return np.stack([self.part_keys[part] for part in parts])

    def candidates(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the segment id and start offset of each candidate window that shares an LSH key with its segment."""
        for part_ids, starts in self.named_windows(text):
            for band in np.unique(self.bands[part_ids]).tolist():
                embedding, in_band = self.embeddings[band], np.flatnonzero(
                    self.bands[part_ids] == band
                )
                for batch in np.array_split(
                    in_band, math.ceil(len(in_band) / WINDOWS_PER_BATCH)
                ):
                    unique_ids, inverse = np.unique(
                        part_ids[batch], return_inverse=True
                    )
                    part_keys = self.keys_of(unique_ids.tolist(), embedding)
                    keys = embedding.keys(
                        [
                            text[start : start + embedding.width]
                            for start in starts[batch].tolist()
                        ]
                    )
                    collides = np.any(
                        [
                            (keys == part_keys[inverse, shift]).any(axis=1)
                            for shift in range(STRIDE)
                        ],
                        0,
                    )
                    yield from zip(
                        part_ids[batch[collides]].tolist(),
                        starts[batch[collides]].tolist(),
                    )

    def search(self, texts: list[bytes]) -> dict[tuple[int, int], int]:
        """Return the exact edit distance of each match in the normalised texts, keyed by (text index, item index)."""
        # A match may be missing its first or last bytes, so separate the texts with a byte that no item contains.
        padding = b"\n" * (int(self.max_edit_rate * MAX_SEGMENT_BYTES) + 2 * STRIDE)
        joined = padding.join([b"", *texts, b""])
        text_starts = np.cumsum(
            [len(padding), *(len(text) + len(padding) for text in texts)]
        )

        def get_row_indices(positions: list[int]) -> list[int]:
            return (
                np.searchsorted(
                    text_starts[:-1] - len(padding), positions, side="right"
                )
                - 1
            ).tolist()

        candidate_starts, distances = defaultdict(set), {}
        candidates = [
            (self.parts[part], start) for part, start in self.candidates(joined)
        ]
        for row, (part, start) in zip(
            get_row_indices([start for _, start in candidates]), candidates
        ):
            candidate_starts[row, part.item].add(
                start - int(text_starts[row]) - part.offset
            )
        for (row, item_idx), starts in candidate_starts.items():
            max_edits = int(self.max_edit_rate * len(self.items[item_idx]))
            if (
                distance := verify_candidates(
                    self.items[item_idx], texts[row], starts, max_edits
                )
            ) <= max_edits:
                distances[row, item_idx] = distance
        for row, text in enumerate(texts if len(self.short_items) else []):
            distances |= {
                (row, item_idx): 0
                for _, item_idx in self.short_items.iter(text.decode("latin-1"))
            }
        return distances


def substring_edit_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text`` (Myers' bit-parallel algorithm).

    In the usual notation, ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal delta
    vectors, and ``d0`` marks zero diagonal deltas.
    """
    if item in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(item):
        match_masks[byte] |= 1 << position
    all_bits = (1 << len(item)) - 1
    last_bit = 1 << (len(item) - 1)
    vp = all_bits
    vn = 0
    distance = len(item)
    min_distance = len(item)
    for byte in text:
        match_mask = match_masks[byte]
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & all_bits
        vn = hp << 1 & d0 & all_bits
    return min_distance


def verify_candidates(
    item: bytes, text: bytes, starts: Iterable[int], max_edits: int
) -> int:
    """Return the item's minimum edit distance near the candidate offsets. The result is exact up to ``max_edits``."""
    margin, regions = 2 * (max_edits + STRIDE), []
    for start in sorted(starts):
        region_start = (
            regions.pop()[0]
            if regions and start - margin <= regions[-1][1]
            else max(start - margin, 0)
        )
        regions.append((region_start, start + len(item) + margin))
    spans = [text[region_start:region_end] for region_start, region_end in regions]
    eligible_spans = (span for span in spans if len(span) >= len(item) - max_edits)
    return min(
        (substring_edit_distance(item, span) for span in eligible_spans),
        default=max_edits + 1,
    )


def search_block(
    corpus: DataFrame,
    ids: dict[bytes, set],
    max_edit_rate: float,
    target_recall: float,
    seed: int,
) -> DataFrame:
    """Return verified matches in ``corpus`` for one block of items. ``ids`` maps each normalised item to its ids."""
    bands = calibrate_bands(split_items(list(ids)), max_edit_rate, target_recall, seed)
    broadcast_ids = corpus.sparkSession.sparkContext.broadcast(ids)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = list(broadcast_ids.value)
        item_ids = list(broadcast_ids.value.values())
        searcher = LeakSearcher(items, bands, max_edit_rate, seed)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], 1 << 21):
                leaks = [
                    (row_slice.start + row, item_id, len(items[item_idx]), distance)
                    for (row, item_idx), distance in searcher.search(
                        list(map(normalise, texts.to_pylist()))
                    ).items()
                    for item_id in item_ids[item_idx]
                ]
                if leaks:
                    indices, *columns = (
                        pa.array(column, pa.int64()) for column in zip(*leaks)
                    )
                    yield pa.record_batch(
                        [*batch.select(DOCUMENT_KEY).take(indices).columns, *columns],
                        LEAK_COLUMNS,
                    )

    return corpus.mapInArrow(
        search_partition, ", ".join(f"{name} long" for name in LEAK_COLUMNS)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    target_recall: float = 0.97,
    seed: int = 42,
) -> DataFrame:
    """Find benchmark items in documents and return one row per matching document-item pair.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_bytes`` and ``edit_distance``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case and whitespace are normalised. A document matches an
    item if any substring is within ``max_edit_rate`` byte edits per byte of the item. Exact matches are always found,
    regardless of item length. ``target_recall`` applies to matches at the maximum edit rate. Items under 32 bytes are
    only matched exactly and may occur by chance; callers can filter them using ``item_bytes``.

    Null and blank texts never match, and the result is empty if either input is. Duplicate rows count once, null ids
    are preserved, and rows that share an id are distinguished by ``text_hash``. If an item occurs several times in a
    document, the minimum distance is reported. Other columns are ignored.
    """
    if not 0 <= max_edit_rate < 0.5:
        raise ValueError("max_edit_rate must be from 0 to below 0.5")
    spark = docs.sparkSession
    path = new_scratch_dir(spark, "leaks")
    corpus = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )

    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("binary")
    ).dropna(subset="text")
    n_items, n_bytes = items.distinct().agg(count("*"), F.sum(F.length("text"))).first()
    n_blocks = max(
        math.ceil(n_items / BLOCK_ITEMS), math.ceil((n_bytes or 0) / BLOCK_BYTES), 1
    )
    for block in range(n_blocks):
        ids = defaultdict(set)
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        for item_id, text in items.filter(in_block).distinct().collect():
            if item := normalise(text):
                ids[item].add(item_id)
        search_block(corpus, dict(ids), max_edit_rate, target_recall, seed).write.mode(
            "append"
        ).parquet(path)
    closest = F.min(
        struct(col("edit_distance").cast("int").alias("edit_distance"), "item_bytes")
    ).alias("closest")
    leaks = spark.read.parquet(path).groupBy(*DOCUMENT_KEY, "item_id").agg(closest)
    return leaks.select(
        *DOCUMENT_KEY, "item_id", "closest.item_bytes", "closest.edit_distance"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    min_item_bytes: int = 0,
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds an item of at least ``min_item_bytes``, preserving all columns."""
    leaks = find_leaks(docs, benchmark, max_edit_rate).filter(
        col("item_bytes") >= min_item_bytes
    )
    return exclude_documents(docs, leaks)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that match a benchmark item within a 10% edit rate, with the item id and edit distance."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).select(
        "doc_id", "item_id", "edit_distance", "item_bytes"
    )
