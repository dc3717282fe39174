"""Byte-level BPE encoding and decoding, with merge rounds vectorized across words.

Each task concatenates the symbols of all distinct words in a slice of texts. Each round merges the
lowest-ranked adjacent pair in every word; ranks are looked up by binary search over the sorted
pair keys. Finished words are removed from the array, so later rounds are cheap.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerolake.llm.arrays import (
    apply_in_slices,
    sizes_to_offsets,
    to_binaries,
    to_bytes,
    to_lists,
)
from aerolake.llm.frames import temp_column_name
from aerolake.llm.pretokens import character_classes, word_offsets

_NO_MERGE = np.iinfo(np.int32).max
_MERGED_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary stored as arrays.

    Attributes:
        tokens: the bytes of each token, indexed by token id.
        byte_ids: the token id of each single byte.
        pair_keys: the sorted ``left << 32 | right`` merge keys, followed by a max-value sentinel.
        pair_ranks: the merge rank of each entry in ``pair_keys``.
        merged_ids: the token id produced by each merge, indexed by rank.
        joinable: for each pair of bytes, whether they are adjacent in any token.
        added: maps added tokens, which always encode to a single token, to their ids.
        classes: the character classes used to pre-tokenize texts into words.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    added: dict[bytes, int]
    classes: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = to_bytes(texts)
        offsets = word_offsets(data, text_offsets, self.classes, self.added)
        words = to_binaries(data, offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        data, offsets = to_bytes(self.tokens.take(pa.array(flat_ids, mask=is_unknown)))
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = to_binaries(data, offsets[sizes_to_offsets(sizes)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes(words)
        # Split words at boundaries no merge can cross, saving thousands of rounds on huge words.
        is_last = ~self.joinable[data, np.roll(data, -1)]
        is_last[offsets[1:] - 1] = True
        ids = self._merge(self.byte_ids.take(data), is_last)
        for token, token_id in self.added.items():
            if (word_index := words.index(token).as_py()) >= 0:
                ids[offsets[word_index]] = token_id
                ids[offsets[word_index] + 1 : offsets[word_index + 1]] = (
                    _MERGED_SENTINEL
                )
        is_token = ids != _MERGED_SENTINEL
        return to_lists(ids[is_token], sizes_to_offsets(is_token)[offsets])

    def _merge(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Run all merge rounds, storing each final token at the position of its first byte."""
        result = np.full(len(symbols), _MERGED_SENTINEL, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        is_stale = ~is_last
        while len(symbols):
            pairs = np.flatnonzero(is_stale & ~is_last)
            ranks[pairs] = self._ranks(symbols[pairs], symbols[pairs + 1])
            ends = np.flatnonzero(is_last) + 1
            sizes = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - sizes), sizes)
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]

            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left] = self.merged_ids[ranks[left]]
            ranks[left] = _NO_MERGE
            is_last[left] = is_last[left + 1]
            is_active[left + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left] = is_stale[left - 1] = True
            active = np.flatnonzero(is_active)
            symbols, positions, is_last, ranks, is_stale = (
                values[active]
                for values in (symbols, positions, is_last, ranks, is_stale)
            )
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file of a plain byte-level BPE; any other kind is refused."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    vocab = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    tokens = {token_id: token for token, token_id in added_tokens.items()}
    for token, token_id in vocab.items():
        if token_id not in tokens:
            tokens[token_id] = bytes(char_to_byte[character] for character in token)

    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    keys = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
    )
    order = np.argsort(keys)
    joinable = np.zeros((256, 256), bool)
    for left, right in merges:
        joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        ),
        byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
        pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
        pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        joinable=joinable,
        added=added_tokens,
        classes=character_classes(),
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a parsed ``tokenizers`` JSON config is supported by this module."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, adding no special tokens.

    Null and empty texts produce an empty list. Added tokens found in a text map to their ids.
    Rows are encoded independently, including duplicates, with no shuffle.
    """
    return docs.withColumn(
        "ids", apply_in_slices(vocabulary.encode, "array<int>", col("text"))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    A null list produces an empty string. Null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded", apply_in_slices(vocabulary.decode, "string", col("ids"))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, adding ``packed_ids`` and ``decoded``.

    Ids are packed as little-endian unsigned 32-bit integers, which training loaders memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        packed = to_binaries(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        return pa.StructArray.from_arrays([packed, vocabulary.decode(ids)], fields)

    fields = ("packed_ids", "decoded")
    temp_col = temp_column_name()
    result = apply_in_slices(
        encode_and_decode, "packed_ids binary, decoded string", col("text")
    )
    output_cols = {field: col(temp_col)[field] for field in fields}
    return docs.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), from the first on."""
    run_starts = np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    return pairs[(pairs - np.maximum.accumulate(run_starts)) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
