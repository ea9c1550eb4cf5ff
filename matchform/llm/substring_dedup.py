"""Removes every long byte substring that occurs more than once in the corpus, using deep-shallow suffix sorting.

Sorting all suffixes would shuffle hundreds of times the corpus size, so only anchored suffixes are sorted. Each sliding
window of the minimum length selects a content-defined anchor (a minimizer), so identical windows select the same one.
Consecutive windows that share an anchor form a chunk. Two chunks can contain identical windows only if they agree on
the bytes right after the anchor, so the hash of those bytes is the bucket key.

1. Split all texts into chunks and keep the locations, but not the bytes, of those that share a bucket.
2. Deduplicate the chunks, so that a passage with a million copies is sorted once, and fetch the bytes of the rest.
3. Sort their suffixes within each shard: multikey quicksort to a shallow depth, then a blind trie per remaining group.
4. Traverse the suffix array's LCP intervals, extend the matches to the left, and remove the repeats from the texts.

The same pass also finds passages shared between documents. For this, each text is additionally encoded with four bytes
per word. Word-encoded chunks carry their source document as ``owner``, and matches within one owner are ignored.

The ``piece`` column identifies a chunk, ``spelling`` is its encoding, and ``share`` is the index of a sub-chunk.
"""

import itertools
import math
import random
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from matchform.llm.lineage import DOCUMENT_KEY
from matchform.llm.text import hash_words, iter_text_slices
from matchform.operators.skew import count_based_skew_join
from matchform.sources.scratch import new_scratch_dir, scratch_scope, materialize

# Multikey quicksort compares KEY_BYTES at a time. Groups still tied at SHALLOW_DEPTH are sorted with a blind trie.
KEY_BYTES = 8
SHALLOW_DEPTH = 32

WINDOWS_PER_SCAN = 1 << 20
CHUNKS_PER_BATCH = 50_000
CHUNKS_PER_SHARD = 20_000
SPLIT_FAN_OUT = 16

# A bucket is split once it exceeds half the average number of chunks per task, unless it is no larger than this.
SMALL_BUCKET_SIZE = 100

# The index of the word encoding, and the number of bytes per encoded word.
WORD_ENCODING = 1
WORD_BYTES = 4

# Columns that a chunk and all its sub-chunks carry through to the sort.
PASSTHROUGH_COLUMNS = ["piece", "spelling", "owner", "copies"]

RESULT_COLUMNS = ["removed_spans", "kept_bytes", "shared_passages"]


class Search(NamedTuple):
    """Search parameters for one encoding: minimum match length and number of anchor candidates (a power of two)."""

    min_length: int
    choices: int

    @classmethod
    def of(cls, min_length: int) -> "Search":
        return cls(min_length, 1 << (max(2 * min_length // 3, 1).bit_length() - 1))


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def blind_trie_sort(suffixes: list[bytes], suffix_ids: list[int]) -> Iterator[int]:
    """Sort suffixes that share a long prefix, using only one full comparison per suffix.

    An internal node holds a depth and a child for each byte seen at that depth, and a leaf lists identical suffixes.
    Bytes between nodes are not stored: a new suffix descends to a leaf without checking them, and a single comparison
    with that leaf gives the branching depth.
    """
    root = {b"": suffix_ids[:1]}
    for suffix_id in suffix_ids[1:]:
        suffix, node = suffixes[suffix_id], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_suffix = suffixes[node[0]]
        if suffix == leaf_suffix:
            node.append(suffix_id)
            continue
        lcp, parent, byte = common_prefix_length(suffix, leaf_suffix), root, b""
        while isinstance(node := parent[byte], tuple) and node[0] < lcp:
            parent, byte = node[1], suffix[node[0] : node[0] + 1]
        if not isinstance(node, tuple) or node[0] > lcp:
            node = parent[byte] = (lcp, {leaf_suffix[lcp : lcp + 1]: node})
        node[1][suffix[lcp : lcp + 1]] = [suffix_id]

    stack = [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            yield from node


def deep_shallow_sort(suffixes: list[bytes]) -> list[int]:
    """Return the suffix array: the indices of the suffixes in lexicographic order."""
    rng = random.Random(0)
    suffix_array = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        suffix_ids, depth = stack.pop()
        if len(suffix_ids) < 2:
            suffix_array.extend(suffix_ids)
        elif depth >= SHALLOW_DEPTH:
            suffix_array.extend(blind_trie_sort(suffixes, suffix_ids))
        else:
            pivot = suffixes[rng.choice(suffix_ids)][depth : depth + KEY_BYTES]
            less, equal, greater = [], [], []
            for suffix_id in suffix_ids:
                key = suffixes[suffix_id][depth : depth + KEY_BYTES]
                (less if key < pivot else equal if key == pivot else greater).append(
                    suffix_id
                )
            stack += [(greater, depth), (equal, depth + KEY_BYTES), (less, depth)]
    return suffix_array


def iter_match_candidates(
    entries: list[tuple], insert_pos: int, owner: int | None
) -> Iterator[Iterator[tuple]]:
    """Yield the match candidates on each side of ``insert_pos``, nearest first.

    A candidate is an entry whose nearest match from a different owner may be the one being inserted. That covers the
    adjacent entry and the rest of its same-owner run, since those cannot match each other. If the run belongs to
    ``owner``, the only candidate is the first entry past it. An owner of None differs from every owner, including None.
    """

    def scan(indices: range) -> Iterator[tuple]:
        run_owner = entries[indices[0]][2]
        for i in indices:
            in_run = run_owner is not None and entries[i][2] == run_owner
            if in_run and run_owner == owner:
                continue
            if in_run or run_owner in (None, owner):
                yield entries[i]
            if not in_run:
                return

    return (
        scan(indices)
        for indices in (range(insert_pos - 1, -1, -1), range(insert_pos, len(entries)))
        if indices
    )


def find_repeated_ranges(
    bodies: list[bytes], anchors: list[int], owners: list[int | None], min_length: int
) -> dict[int, tuple[int, int]]:
    """Map each chunk that shares ``min_length`` bytes around its anchor with another owner to its matched range.

    LCP intervals are merged bottom-up. Each interval keeps its members sorted by the reversed text before their
    anchors, so the nearest entry from another owner gives the longest left extension and no other pair needs to be
    compared. The smaller interval is always merged into the larger.
    """
    suffixes = [body[anchor:] for body, anchor in zip(bodies, anchors)]
    suffix_array = deep_shallow_sort(suffixes)
    lcp = [
        common_prefix_length(suffixes[left], suffixes[right])
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    min_depth = min_length - max(anchors)
    merges = sorted(
        ((depth, pos) for pos, depth in enumerate(lcp) if depth >= min_depth),
        reverse=True,
    )

    members = [[(bodies[i][: anchors[i]][::-1], i, owners[i])] for i in suffix_array]
    sole_owner = [owners[i] for i in suffix_array]
    other_end = list(range(len(suffix_array)))
    ranges = {}
    for depth, pos in merges:
        first, last = other_end[pos], other_end[pos + 1]
        smaller, larger = sorted((members[first], members[pos + 1]), key=len)
        if sole_owner[first] != sole_owner[pos + 1]:
            sole_owner[first] = None
        for entry in smaller:
            insert_pos = bisect_left(larger, entry)
            for candidates in (
                iter_match_candidates(larger, insert_pos, entry[2])
                if sole_owner[first] is None
                else ()
            ):
                for reversed_prefix, candidate_id, _ in candidates:
                    left_extension = common_prefix_length(entry[0], reversed_prefix)
                    if left_extension + depth < min_length:
                        break
                    for i in (entry[1], candidate_id):
                        start, end = ranges.get(i, (anchors[i], anchors[i]))
                        ranges[i] = min(start, anchors[i] - left_extension), max(
                            end, anchors[i] + depth
                        )
            larger.insert(insert_pos, entry)
        members[first], other_end[first], other_end[last] = larger, last, first
    return ranges


def split_into_chunks(
    text: bytes, min_length: int, num_candidates: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the bucket, digest, start, length and anchor offset of each chunk. Every window is in exactly one chunk.

    A window's anchor is the position with the lowest n-gram hash among its first ``num_candidates`` (a power of two).
    """
    key_length = min_length - num_candidates + 1
    for offset in range(0, len(text) - min_length + 1, WINDOWS_PER_SCAN):
        segment = text[offset : offset + WINDOWS_PER_SCAN + min_length - 1]
        num_positions = len(segment) - key_length + 1
        ngrams = np.ndarray(num_positions, "<u8", segment + bytes(8), strides=1) << (
            64 - 8 * min(key_length, 8)
        )
        minima = (ngrams * np.uint64(0x9E3779B97F4A7C15)) >> 32 << 32 | np.arange(
            num_positions, dtype=np.uint64
        )
        for level in range(num_candidates.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        starts = [0, *(np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist()]
        for start, stop, anchor in zip(
            starts, [*starts[1:], len(minima)], (minima[starts] & 0xFFFFFFFF).tolist()
        ):
            body = segment[start : stop + min_length - 1]
            bucket = xxhash.xxh3_64_intdigest(segment[anchor : anchor + key_length])
            yield bucket, xxhash.xxh3_64_intdigest(body), offset + start, len(
                body
            ), anchor - start


def encode_words(texts: pa.Array) -> list[bytes]:
    """Encode every word of each text as ``WORD_BYTES`` of its hash. Only a word's first byte has the high bit set."""
    hashes, row_indices = hash_words(texts)
    codes = (hashes & 0x7F7F7F7F | 0x80).astype("<u4").tobytes()
    offsets = (
        WORD_BYTES * np.searchsorted(row_indices, np.arange(len(texts) + 1))
    ).tolist()
    return [codes[start:stop] for start, stop in itertools.pairwise(offsets)]


def encode_texts(texts: pa.Array) -> list[list[bytes]]:
    """Return the texts as raw bytes and as word codes. A chunk's ``spelling`` is an index into this list."""
    return [texts.to_pylist(), encode_words(texts)]


def select_by_encoding(values: Iterable[int]) -> Column:
    return lit(list(values))[col("spelling")]


def has_multiple_owners() -> Column:
    """Return an aggregate that flags groups of identical chunks as repeats, unless all share one non-null ``owner``."""
    same_owner = (count("owner") == count("*")) & (F.min("owner") == F.max("owner"))
    return (count("*") > 1) & ~same_owner


def drop_singleton_buckets(chunks: DataFrame) -> DataFrame:
    """Drop single-row buckets and add the bucket size as ``group_rows``. Expects materialized input."""
    bucket_sizes = (
        chunks.groupBy("bucket")
        .agg(count("*").alias("group_rows"))
        .filter(col("group_rows") > 1)
    )
    return count_based_skew_join(
        chunks, materialize(bucket_sizes, "bucket-sizes"), ["bucket"], col("group_rows")
    )


def split_skewed_buckets(
    chunks: DataFrame, searches: list[Search], max_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks in buckets of at most ``max_size``, and the repeated ranges found while splitting.

    A common passage that appears in many contexts fills a bucket with distinct chunks. Their windows are partitioned
    into sub-chunks by distance from the anchor. The windows of a sub-chunk have more bytes in common, which gives a
    more selective bucket key. Eventually the key covers a whole window and the bucket needs no sorting, so every
    bucket ends up within the limit and no match is lost.
    """
    is_oversized = col("group_rows") > max_size
    anchor = col("anchor")
    min_length = select_by_encoding(n for n, _ in searches)
    offset = col("offset")
    full_range_cols = [
        "piece",
        "copies",
        offset.alias("first"),
        (offset + F.length("body")).alias("stop"),
    ]
    sortable = chunks.filter(~is_oversized)
    ranges = chunks.select(full_range_cols).limit(0)
    widths = [search.choices for search in searches]
    while not chunks.filter(is_oversized).isEmpty():
        fan_outs = [min(SPLIT_FAN_OUT, width) for width in widths]
        widths = [width // fan_out for width, fan_out in zip(widths, fan_outs)]
        num_candidates = select_by_encoding(widths)
        first = greatest(anchor - num_candidates + 1, lit(0))
        last = least(anchor, F.length("body") - min_length)
        common_bytes = substring("body", anchor + 1, min_length - num_candidates + 1)
        subchunks = materialize(
            chunks.filter(is_oversized)
            .withColumn(
                "share", explode(sequence(lit(0), select_by_encoding(fan_outs) - 1))
            )
            .withColumn("anchor", anchor - col("share") * num_candidates)
            .filter(first <= last)
            .select(
                *PASSTHROUGH_COLUMNS,
                xxhash64("bucket", "share", common_bytes).alias("bucket"),
                (offset + first).alias("offset"),
                (anchor - first).alias("anchor"),
                substring("body", first + 1, last - first + min_length).alias("body"),
            )
            .withColumns(
                {
                    "digest": xxhash64("bucket", "anchor", "body"),
                    "place": xxhash64("piece", "offset"),
                }
            ),
            "crowded-shares",
        )
        # Identical sub-chunks from different owners are repeats in full, so only one representative is processed further.
        aggs = [
            has_multiple_owners().alias("repeats"),
            F.min("place").alias("chosen"),
            count("*").alias("equals"),
        ]
        groups = materialize(
            subchunks.groupBy("digest").agg(*aggs).filter(col("repeats")),
            "equal-shares",
        )
        flagged = materialize(
            count_based_skew_join(subchunks, groups, ["digest"], col("equals"), "left"),
            "judged-shares",
        )
        ranges = ranges.unionByName(
            flagged.filter(col("repeats")).select(full_range_cols)
        )
        if max(widths) == 1:
            break
        is_unmatched = col("repeats").isNull()
        deduped = flagged.filter(
            (num_candidates > 1) & (is_unmatched | (col("place") == col("chosen")))
        )
        deduped = deduped.withColumn("owner", when(is_unmatched, col("owner")))
        chunks = drop_singleton_buckets(
            deduped.select(*PASSTHROUGH_COLUMNS, "bucket", "offset", "anchor", "body")
        )
        chunks = materialize(chunks, "crowded-pieces")
        sortable = sortable.unionByName(chunks.filter(~is_oversized))
    return sortable, ranges


def shared_pieces(texts: DataFrame, searches: list[Search]) -> DataFrame:
    """Materialize the locations of all chunks that share a bucket. Only word-encoded chunks have an ``owner``."""
    col_names = [
        "doc_id",
        "text_hash",
        "bucket",
        "digest",
        "spelling",
        "start",
        "length",
        "anchor",
    ]

    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                chunks = (
                    (row, bucket ^ encoding, digest ^ encoding, encoding, *location)
                    for encoding, encoded in enumerate(encode_texts(text_slice))
                    for row, text in enumerate(encoded, row_slice.start)
                    for bucket, digest, *location in split_into_chunks(
                        text, *searches[encoding]
                    )
                )
                # Bound the output batch size: a text of one repeated byte produces a chunk per byte.
                while chunk_batch := list(itertools.islice(chunks, CHUNKS_PER_BATCH)):
                    row, bucket, digest, *location = (
                        np.array(chunk_batch, np.uint64).view(np.int64).T
                    )
                    keys, location = batch.select(DOCUMENT_KEY).take(
                        row
                    ).columns, np.array(location, np.int32)
                    yield pa.record_batch([*keys, bucket, digest, *location], col_names)

    spark = texts.sparkSession
    col_types = [dict(texts.dtypes)["doc_id"], *["long"] * 3, *["int"] * 4]
    path = new_scratch_dir(spark, "shared-pieces")
    with scratch_scope(spark):
        locations = texts.mapInArrow(
            locate_chunks, ", ".join(map(" ".join, zip(col_names, col_types)))
        )
        drop_singleton_buckets(materialize(locations, "located-pieces")).drop(
            "group_rows"
        ).write.parquet(path)
    owner = when(col("spelling") == WORD_ENCODING, xxhash64(*DOCUMENT_KEY))
    return spark.read.parquet(path).withColumn("owner", owner)


def with_chunk_bodies(distinct_chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct chunks that share a bucket, with their ``body`` and the bucket size as ``group_rows``."""

    def fetch_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                doc_chunks, encoded = batch["wanted"][row_slice], encode_texts(
                    text_slice
                )
                rows, chunks = (
                    np.arange(len(text_slice)).repeat(doc_chunks.value_lengths()),
                    doc_chunks.flatten(),
                )
                locations = zip(
                    rows,
                    *(
                        chunks.field(name).to_pylist()
                        for name in ["spelling", "start", "length"]
                    ),
                )
                bodies = [
                    encoded[encoding][row][start : start + length]
                    for row, encoding, start, length in locations
                ]
                yield pa.record_batch(
                    {"wanted": chunks, "body": pa.array(bodies, pa.binary())}
                )

    chunk_cols = [*PASSTHROUGH_COLUMNS, "bucket", "anchor", "group_rows"]
    requests = drop_singleton_buckets(distinct_chunks).groupBy("doc")
    requests = requests.agg(
        collect_list(struct(*chunk_cols, "start", "length")).alias("wanted")
    )
    request_type = requests.schema["wanted"].dataType.elementType.simpleString()
    # Duplicate rows have the same text, so only one is needed.
    joined = (
        texts.select(xxhash64(*DOCUMENT_KEY).alias("doc"), "text")
        .join(requests, "doc")
        .dropDuplicates(["doc"])
    )
    with_bodies = joined.mapInArrow(fetch_bodies, f"wanted {request_type}, body binary")
    fields = [f"wanted.{name}" for name in chunk_cols]
    return materialize(
        with_bodies.select(*fields, lit(0).alias("offset"), "body"), "piece-bodies"
    )


def repeated_ranges(
    texts: DataFrame, searches: list[Search], max_bucket_chunks: int
) -> DataFrame:
    """Return ranges from ``start`` to ``end`` that together cover the repeats of each document and encoding."""
    candidates = shared_pieces(texts, searches)
    doc_hash = xxhash64(*DOCUMENT_KEY)
    aggs = [
        F.min(doc_hash).alias("doc"),
        min_by("start", doc_hash).alias("start"),
        F.min("owner").alias("owner"),
    ]
    distinct_chunks = (
        candidates.groupBy("bucket", "digest", "spelling", "length", "anchor")
        .agg(has_multiple_owners().alias("repeats"), count("*").alias("copies"), *aggs)
        .withColumns(
            {
                "piece": struct("bucket", "digest"),
                "owner": when(~col("repeats"), col("owner")),
            }
        )
    )
    distinct_chunks = materialize(distinct_chunks.drop("digest"), "distinct-pieces")
    chunks = with_chunk_bodies(distinct_chunks, texts)

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_size = min(
        max_bucket_chunks,
        max(chunks.count() // (2 * num_partitions), SMALL_BUCKET_SIZE),
    )
    sortable, subchunk_ranges = split_skewed_buckets(chunks, searches, max_size)

    def find_shard_matches(shard: pa.Table) -> pa.Table:
        tables = []
        for encoding in pc.unique(shard["spelling"]).to_pylist():
            encoding_rows = shard.filter(pc.field("spelling") == encoding)
            columns = (
                encoding_rows[name].to_pylist() for name in ["body", "anchor", "owner"]
            )
            spans = find_repeated_ranges(*columns, searches[encoding].min_length)
            matched = encoding_rows.select(["piece", "copies", "offset"]).take(
                pa.array(list(spans), pa.int64())
            )
            first, stop = (
                np.array(list(spans.values()), np.int32).reshape(-1, 2).T
                + matched["offset"].to_numpy()
            )
            tables.append(
                matched.drop_columns("offset")
                .append_column("first", [first])
                .append_column("stop", [stop])
            )
        return pa.concat_tables(tables)

    num_shards = max(math.ceil(sortable.count() / CHUNKS_PER_SHARD), num_partitions)
    matched_ranges = (
        sortable.withColumn("shard", pmod("bucket", lit(num_shards)).cast("int"))
        .drop("bucket", "group_rows")
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            find_shard_matches,
            "piece struct<bucket: long, digest: long>, copies long, first int, stop int",
        )
    )
    full_range_cols = [lit(0).alias("first"), col("length").alias("stop")]
    duplicate_ranges = distinct_chunks.filter(col("repeats")).select(
        "piece", "copies", *full_range_cols
    )
    ranges = materialize(
        matched_ranges.unionByName(duplicate_ranges).unionByName(subchunk_ranges),
        "repeated-ranges",
    )
    bounds = {"start": col("start") + col("first"), "end": col("start") + col("stop")}
    locations = candidates.select(
        *DOCUMENT_KEY, "bucket", "digest", "spelling", "start"
    )
    return count_based_skew_join(
        locations, ranges.select("*", "piece.*"), ["bucket", "digest"], col("copies")
    ).withColumns(bounds)


def merge_overlapping_ranges(ranges: DataFrame, passage_words: int) -> DataFrame:
    """Merge the overlapping or adjacent ranges of each ``doc`` into ``removed_spans`` and ``shared_passages``."""
    is_word_encoded = col("spelling") == WORD_ENCODING
    start = col("start")
    end = col("end")
    # Trim to word boundaries: a match may extend by chance into the first or last bytes of a different word's code.
    unit_bytes = when(is_word_encoded, WORD_BYTES).otherwise(1)
    ranges = ranges.select(
        struct(*DOCUMENT_KEY).alias("doc"),
        "spelling",
        ceil(start / unit_bytes).cast("int").alias("start"),
        floor(end / unit_bytes).cast("int").alias("end"),
    ).filter(~is_word_encoded | (end - start >= passage_words))

    window_spec = Window.partitionBy("doc", "spelling").orderBy("start", "end")
    starts_new_span = start > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    filters = {"removed_spans": ~is_word_encoded, "shared_passages": is_word_encoded}
    aggs = {
        name: collect_list(when(condition, struct("start", "end")))
        for name, condition in filters.items()
    }
    return (
        ranges.repartition("doc")
        .withColumn("after_gap", starts_new_span)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("doc", "spelling", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(*[sort_array(spans).alias(name) for name, spans in aggs.items()])
    )


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 400,
    max_bucket_chunks: int = 20_000,
    passage_words: int = 51,
) -> DataFrame:
    """Find every byte of ``text`` covered by a substring of ``min_length`` bytes that also occurs at another position.

    Adds ``removed_spans``, the maximal ``[start, end)`` ranges of such bytes, and ``kept_bytes``, the remainder of the
    full UTF-8 text; a span boundary may fall inside a character. All occurrences are removed, including the first.
    They may overlap or be in the same document, but never cross a document boundary. ``max_bucket_chunks`` bounds the
    work per task and does not affect the result.

    Also adds ``shared_passages``: the maximal ranges of word indices covered by sequences of ``passage_words``
    consecutive words that also occur in another document. Words are split on ASCII whitespace, with A-Z lowercased,
    and compared by 28 bits of their hashes. These passages are reported regardless of their length in bytes.

    All rows are preserved. A null text is treated as empty. A duplicate row counts as another occurrence of its text,
    but not as another document. Ids may be null or non-unique. Other columns pass through, except that those with the
    same name as a result column are replaced.
    """
    if min(min_length, max_bucket_chunks, passage_words) < 1:
        raise ValueError(
            "min_length, max_bucket_pieces and passage_words must be positive"
        )
    spark = docs.sparkSession
    key_cols = ["doc_id", xxhash64("text").alias("text_hash")]
    searches = [Search.of(min_length), Search.of(WORD_BYTES * passage_words)]
    path = new_scratch_dir(spark, "spans")
    with scratch_scope(spark):
        ranges = repeated_ranges(
            docs.select(*key_cols, "text"), searches, max_bucket_chunks
        )
        merge_overlapping_ranges(ranges, passage_words).write.parquet(path)

    @arrow_udf("binary")
    def remove_spans(
        batch: pa.Array, span_starts: pa.Array, span_ends: pa.Array
    ) -> pa.Array:
        arrays = []
        for row_slice, text_slice in iter_text_slices(batch):
            columns = (
                column.to_pylist()
                for column in (text_slice, span_starts[row_slice], span_ends[row_slice])
            )
            deduped_texts = [
                b"".join(
                    text[end:start]
                    for end, start in zip([0, *ends], [*starts, len(text)])
                )
                for text, starts, ends in zip(*columns)
            ]
            arrays.append(pa.array(deduped_texts, pa.binary()))
        return pa.concat_arrays(arrays)

    keyed_docs = docs.drop(*RESULT_COLUMNS).select(
        struct(*key_cols).alias("doc"), struct("*").alias("row")
    )
    span_cols = [
        coalesce(name, array()).alias(name)
        for name in ["removed_spans", "shared_passages"]
    ]
    with_spans = keyed_docs.join(spark.read.parquet(path), "doc", "left").select(
        "row.*", *span_cols
    )
    return with_spans.withColumn(
        "kept_bytes", remove_spans("text", "removed_spans.start", "removed_spans.end")
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing repeats of 400 bytes or more, with a digest of the remaining text.

    ``n_shared_words`` counts the words in passages of over 50 words that also occur in another document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def sum_span_lengths(col_name: str) -> Column:
        return aggregate(
            col_name, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )

    return remove_repeated_substrings(docs, min_length=400, passage_words=51).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        sum_span_lengths("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("shared_passages").alias("n_shared_words"),
    )
