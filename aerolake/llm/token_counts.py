"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Adjacent chunks are aligned at an offset in their overlap where both start a new pre-token (a
"word", which the tokenizer encodes independently). By induction over the chunks, that offset is
also a boundary in the encoding of the full text:

* The left chunk is aligned with the full text, so its boundaries are valid, except near its end,
  where a lookahead or an added token may have been truncated. A margin at the end is excluded.
* Pre-tokenization uses no lookbehind, so the right chunk is also aligned from any valid boundary
  that it shares with the left chunk.

If any seam (the overlap of two adjacent chunks) has no shared boundary, the document is rechunked
with larger overlaps.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding, Tokenizer

from aerolake.functions.sql import alias_exprs
from aerolake.llm.arrays import apply_in_slices, iter_slices
from aerolake.llm.bpe import is_plain_byte_level, load_vocabulary
from aerolake.llm.frames import temp_column_name
from aerolake.operators.stacking import union_by_name
from aerolake.sources.scratch import Workspace, materialize

OVERLAP_GROWTH_FACTOR = 8
"""Multiplier applied to the overlap size after a failed alignment."""

_LOOK_AHEAD = 4
_TEXT_FIELDS = {"digest": pa.string(), "chunks": pa.int32()}
_CHUNK_SCHEMA = pa.schema(_TEXT_FIELDS | {"number": pa.int32(), "piece": pa.string()})
_BOUNDARY_SCHEMA = pa.schema(
    _TEXT_FIELDS | dict.fromkeys(("seam", "position", "sides", "tokens"), pa.int64())
)


@dataclass(frozen=True)
class _Layout:
    """Chunk ``n`` spans the ``n``-th block of ``size`` characters plus ``overlap`` on each side."""

    size: int
    overlap: int

    def start(self, number: int) -> int:
        return max(number * self.size - self.overlap, 0)

    def end(self, number: int) -> int:
        return (number + 1) * self.size + self.overlap

    def widened(self) -> "_Layout":
        overlap = OVERLAP_GROWTH_FACTOR * self.overlap
        return _Layout(max(self.size, 2 * overlap), overlap)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with post-processing, padding and truncation disabled."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    overrides = {"post_processor": None, "padding": None, "truncation": None}
    return Tokenizer.from_str(json.dumps(config | overrides))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without adding special tokens.

    Null and empty texts have 0 tokens. Each occurrence of an added token counts as one token.
    All rows are returned, including duplicates; large texts are deduplicated for encoding.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file, required only on the driver.
        chunk_chars: chunk size in characters. Texts whose byte length exceeds this are chunked.
        overlap_chars: initial number of characters a chunk extends into each adjacent chunk.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    tokenizer = load_tokenizer(tokenizer_path)
    text = coalesce("text", lit(""))
    is_large = octet_length(text) > chunk_chars
    digest = sha2(text, 256)
    large_docs = docs.where(is_large)
    texts = large_docs.select(digest.alias("digest"), "text")
    totals = _count_chunked_tokens(
        texts, tokenizer, _Layout(chunk_chars, overlap_chars)
    )

    join_key = temp_column_name()
    total_col = temp_column_name()
    joined = large_docs.withColumn(join_key, digest).join(
        totals.toDF(join_key, total_col), join_key
    )
    token_count = apply_in_slices(
        _make_whole_text_counter(tokenizer, tokenizer_path), "long", text
    )
    small_docs = docs.where(~is_large).withColumn("n_tokens", token_count)
    return small_docs.union(
        joined.withColumn("n_tokens", col(total_col)).drop(join_key, total_col)
    )


def _count_chunked_tokens(
    texts: DataFrame, tokenizer: Tokenizer, layout: _Layout
) -> DataFrame:
    """Return ``digest`` and ``tokens`` for each distinct text.

    Unaligned texts are retried with larger overlaps, in the worst case as a single chunk.
    """
    with Workspace(texts.sparkSession, "token-counts") as workspace:
        aligned_totals = []
        while True:
            split, encode = partial(_split_into_chunks, layout), partial(
                _encode_chunk_boundaries, tokenizer, layout
            )
            chunks = texts.mapInArrow(
                split, from_arrow_schema(_CHUNK_SCHEMA)
            ).distinct()
            boundaries = chunks.mapInArrow(encode, from_arrow_schema(_BOUNDARY_SCHEMA))
            totals, metrics = workspace.store_measured(
                _splice(boundaries), failed="count_if(NOT aligned)"
            )
            aligned_totals.append(totals.where("aligned").drop("aligned"))
            if not metrics["failed"]:
                return materialize(union_by_name(aligned_totals), "token-totals")
            texts = texts.join(totals.where("NOT aligned"), "digest", "left_semi")
            layout = layout.widened()


def _splice(boundaries: DataFrame) -> DataFrame:
    """Sum token counts per text, aligning adjacent chunks at their first shared boundary."""
    shared = (
        boundaries.groupBy("digest", "chunks", "seam", "position")
        .agg(*alias_exprs(sides="sum(sides)", tokens="sum(tokens)"))
        .where("sides = 2")
    )
    seams = shared.groupBy("digest", "chunks", "seam").agg(
        *alias_exprs(step="min_by(tokens, position)")
    )
    agg_exprs = alias_exprs(tokens="sum(step)", aligned="count(*) = chunks")
    return seams.groupBy("digest", "chunks").agg(*agg_exprs).drop("chunks")


def _make_whole_text_counter(
    tokenizer: Tokenizer, path: str
) -> Callable[[pa.Array], pa.Array]:
    """Build a token counter for unchunked texts.

    These need no offsets, so a byte-level BPE can use the faster array encoder.
    """
    if is_plain_byte_level(json.loads(tokenizer.to_str())):
        vocabulary = load_vocabulary(path)
        return lambda texts: vocabulary.encode(texts).value_lengths().cast(pa.int64())

    def count(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(map(len, encodings), pa.int64())

    return count


def _split_into_chunks(
    layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = []
            for digest, text in _iter_rows(batch[row_slice]):
                n_chunks = -(-len(text) // layout.size)
                chunks = (
                    text[layout.start(n) : layout.end(n)] for n in range(n_chunks)
                )
                rows += [(digest, n_chunks, n, chunk) for n, chunk in enumerate(chunks)]
            yield _to_record_batch(rows, _CHUNK_SCHEMA)


def _encode_chunk_boundaries(
    tokenizer: Tokenizer, layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pre-token boundaries in each chunk's overlaps, with their token offsets.

    Offsets are positive at a chunk's end and negated at its start, so summing over a text's seams
    gives its total token count. The end of the text is emitted as an already aligned seam.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOK_AHEAD + max(
        (len(token.content) for token in added_tokens), default=0
    )

    def iter_boundaries(n_chunks: int, number: int, chunk: str) -> Iterator[tuple]:
        encoding = tokenizer.encode(chunk, add_special_tokens=False)
        start = layout.start(number)
        if number:
            for char_offset, token_offset in _iter_pretoken_offsets(
                encoding, margin, 2 * layout.overlap
            ):
                yield number, start + char_offset, 1, -token_offset
        if number == n_chunks - 1:
            yield n_chunks, start + len(chunk), 2, len(encoding)
        else:
            stable_end = len(chunk.rstrip()) - margin
            for char_offset, token_offset in _iter_pretoken_offsets(
                encoding, layout.start(number + 1) - start, stable_end
            ):
                yield number + 1, start + char_offset, 1, token_offset

    for batch in batches:
        for row_slice in iter_slices(batch["piece"]):
            rows = [
                (digest, n_chunks, *boundary)
                for digest, n_chunks, number, chunk in _iter_rows(batch[row_slice])
                for boundary in iter_boundaries(n_chunks, number, chunk)
            ]
            if rows:
                yield _to_record_batch(rows, _BOUNDARY_SCHEMA)


def _iter_pretoken_offsets(
    encoding: Encoding, low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield the character and token offsets of the pre-tokens that start in ``[low, high)``."""

    def get_char_offset(token_idx: int) -> int:
        return encoding.token_to_chars(token_idx)[0]

    start, end = (
        bisect_left(range(len(encoding)), bound, key=get_char_offset)
        for bound in (low, high)
    )
    for token_idx in range(max(start, 1), end):
        if encoding.token_to_word(token_idx) != encoding.token_to_word(token_idx - 1):
            yield get_char_offset(token_idx), token_idx


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
