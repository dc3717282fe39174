"""Helpers for vectorized text processing within a task, using flat Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2 << 20
"""Bytes of text a task processes at once. This, not Spark's batch size, determines memory usage."""


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        distinct: the vocabulary of unique words.
        codes: each word's index in ``distinct``.
        owners: the index of each word's source text.
        counts: the word count of each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded_words = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded_words.dictionary,
        encoded_words.indices.to_numpy(),
        text_indices,
        word_counts,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def get_segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of contiguous segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the segments of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the segments of ``values`` delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about ``target_size`` bytes or elements, never splitting a text or list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
        // target_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        (combined_batch,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        keys = combined_batch[key].to_numpy()
        if last_key_start := np.searchsorted(keys, keys[-1]):
            yield combined_batch[:last_key_start]
        pending = [combined_batch[last_key_start:]]
    yield from pending


def apply_in_slices(
    function: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply an array-to-array function to a column as an Arrow UDF, using :func:`iter_slices`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield function(batch[batch_slice])

    return arrow_udf(process_batches, return_type)(column)
