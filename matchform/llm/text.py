"""Converts Arrow batches of texts into the flat NumPy arrays that the operators process inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_SLICE_ROWS = 4096


def iter_text_slices(
    texts: pa.Array, max_bytes: int = 1 << 20
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch into slices of whole texts, so that working memory does not grow with the batch size.

    Yields each slice's row range and its texts as bytes, with nulls treated as empty. A text larger than ``max_bytes``
    gets its own slice.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop), texts[start:stop]
        start = stop


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and the row index of every word in ``texts``, in order.

    Words are split on ASCII whitespace, with A-Z lowercased. Each distinct word is hashed once.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.view(pa.large_string()))
    )
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.view(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_ids = words.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(vocabulary).to_numpy()[word_ids] > 0
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
    )
    return hashes[word_ids[is_word]], row_indices[is_word]
