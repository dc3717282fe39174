"""Build each document's set of word shingles, sorted by ascending document frequency.

A corpus has about as many shingles as words, so they are never exploded into Spark rows. Documents
are hash-partitioned into *blocks* of bounded size. Each block's counts are packed and shuffled to
*shards* of the hash range, which sum them and return the totals. Even a shingle that occurs in a
third of all documents therefore takes only one entry per block.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from aerolake.llm.arrays import (
    hash_strings,
    sizes_to_offsets,
    split_words,
    to_binaries,
    to_bytes,
    to_lists,
)

BLOCK_BYTES = 4 << 20
"""Average bytes of text per block; a task needs about twenty times as much memory."""

_BLOCKS_PER_SHARD = 2
_BYTES_PER_ROW = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)
_MAX_FREQUENCY = np.iinfo(np.uint32).max


def build_ordered_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``digest`` and ``shared`` for each row.

    ``shared`` holds the hashes of shingles that may also occur in other documents, rarest first;
    the omitted unique shingles would sort before them. ``digest`` identifies the full set. If too
    few shingles are shared for any Jaccard similarity to reach ``threshold``, ``digest`` is null
    and ``shared`` is empty.
    """
    total_bytes = docs.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {_BYTES_PER_ROW})"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    num_shards = math.ceil(num_blocks / _BLOCKS_PER_SHARD)
    block_expr = f"pmod(xxhash64(doc_id, text), {num_blocks}L) AS block"
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", block_expr
    ).repartition("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, shingle_size, num_shards)

    def sort_shingles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _sort_block_shingles(block, totals, shingle_size, threshold)

    counts_df = texts_df.groupBy("block").applyInArrow(
        count_shingles, "block long, shard long, keys binary, counts binary"
    )
    totals_df = counts_df.groupBy("shard").applyInArrow(
        _sum_shard_counts, "block long, shard long, totals binary"
    )
    cogrouped = texts_df.groupBy("block").cogroup(totals_df.groupBy("block"))
    return cogrouped.applyInArrow(
        sort_shingles, "doc_id long, n_shingles long, digest binary, shared array<long>"
    )


def hash_distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, ascending, with text indices."""
    words = split_words(pc.ascii_lower(texts))
    # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
    text_offsets = sizes_to_offsets(words.counts + shingle_size)
    padded = np.zeros(text_offsets[-1], np.uint64)
    positions = np.arange(len(words.codes)) + shingle_size * words.owners
    padded[positions] = hash_strings(words.distinct)[words.codes]

    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> _HALF_HASH_BITS
    last_starts = text_offsets[:-1] + np.maximum(words.counts - shingle_size, 0)
    is_start = positions <= last_starts[words.owners]
    hashes = hashes[positions[is_start]]
    doc_indices = words.owners[is_start]

    distinct_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(hash_indices << 32 | doc_indices)
    pairs = pairs[_find_run_offsets(pairs)[:-1]]
    return distinct_hashes[pairs >> 32], pairs & 0xFFFFFFFF


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_shards: int
) -> pa.Table:
    """Return the block's shingle keys and document frequencies, packed into one row per shard.

    Within a shard, shingles are keyed by 32 bits. A rare collision only inflates the frequencies
    of two shingles, equally in all documents, and any consistent order yields the same matches.
    """
    hashes, _ = hash_distinct_shingles(block["text"].combine_chunks(), shingle_size)
    run_offsets = _find_run_offsets(hashes)
    distinct_hashes = hashes[run_offsets[:-1]]
    shard_ids = (
        (distinct_hashes >> _HALF_HASH_BITS) * np.uint64(num_shards) >> _HALF_HASH_BITS
    ).astype(np.int64)
    shard_offsets = _find_run_offsets(shard_ids)
    return pa.table(
        {
            "block": np.full(len(shard_offsets) - 1, block["block"][0].as_py()),
            "shard": shard_ids[shard_offsets[:-1]],
            "keys": to_binaries(distinct_hashes.astype(np.uint32), shard_offsets),
            "counts": to_binaries(
                np.diff(run_offsets).astype(np.uint32), shard_offsets
            ),
        }
    )


def _sum_shard_counts(shard: pa.Table) -> pa.Table:
    keys, offsets = _unpack(shard["keys"])
    counts, _ = _unpack(shard["counts"])
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(key_indices, counts), _MAX_FREQUENCY).astype(
        np.uint32
    )
    packed_totals = to_binaries(totals[key_indices], offsets)
    return shard.select(["block", "shard"]).append_column("totals", packed_totals)


def _sort_block_shingles(
    block: pa.Table, totals: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    hashes, doc_indices = hash_distinct_shingles(
        block["text"].combine_chunks(), shingle_size
    )
    frequencies, _ = _unpack(totals.sort_by("shard")["totals"])
    frequencies = np.repeat(frequencies, np.diff(_find_run_offsets(hashes)))
    count_per_doc = partial(np.bincount, minlength=len(block))
    sizes = count_per_doc(doc_indices)
    n_shared = count_per_doc(doc_indices[frequencies > 1])
    is_candidate = (n_shared * threshold.denominator >= sizes * threshold.numerator) & (
        sizes > 0
    )

    selected = np.flatnonzero(is_candidate[doc_indices])
    selected = selected[
        np.argsort(doc_indices[selected] << 32 | frequencies[selected], kind="stable")
    ]
    packed_sets = to_binaries(
        hashes[selected], sizes_to_offsets(sizes * is_candidate)
    ).to_pylist()
    digests = [
        xxhash.xxh3_128_digest(packed) if packed else None for packed in packed_sets
    ]
    shared_hashes = hashes[selected[frequencies[selected] > 1]].view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_lists(
                shared_hashes, sizes_to_offsets(n_shared * is_candidate)
            ),
        }
    )


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(packed.combine_chunks())
    return data.view(np.uint32), offsets // 4


def _find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
