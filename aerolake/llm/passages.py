"""Split texts into passages and extract language-agnostic features from each."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolake.llm.arrays import (
    hash_strings,
    sizes_to_offsets,
    get_segment_positions,
    split_words,
)

PASSAGE_WORDS = 48

# Punctuation that commonly ends a word in prose.
_PROSE_MARKS = list(".,;:")
_CHARACTER_KINDS = 5
_SHAPES = 3 * _CHARACTER_KINDS**2
_LENGTHS = 20
_WORD_BUCKETS = 64
_REPEAT_KINDS = 3

FEATURES = _SHAPES + _LENGTHS + _WORD_BUCKETS + _REPEAT_KINDS


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of :data:`FEATURES` values per passage, and each text's passage count.

    Texts are split evenly into passages of at most :data:`PASSAGE_WORDS` words; a text with no
    words gets one all-zero passage. The features are the square roots of normalised histograms of
    word shape, length, hash bucket and repetition (of an earlier or the preceding word).
    """
    words = split_words(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    local_ids = (
        get_segment_positions(words.counts)
        * passage_counts[words.owners]
        // words.counts[words.owners]
    )
    passage_ids = sizes_to_offsets(passage_counts)[words.owners] + local_ids
    n_passages = passage_counts.sum()

    def histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + values, minlength=n_passages * n_bins
        )
        return counts.reshape(n_passages, n_bins).astype(np.float32)

    length_bins = np.minimum(pc.utf8_length(words.distinct).to_numpy(), _LENGTHS) - 1
    hash_buckets = (hash_strings(pc.utf8_lower(words.distinct)) % _WORD_BUCKETS).astype(
        np.int64
    )
    histograms = [
        histogram(_encode_word_shapes(words.distinct)[words.codes], _SHAPES),
        histogram(length_bins[words.codes], _LENGTHS),
        histogram(hash_buckets[words.codes], _WORD_BUCKETS),
        histogram(_classify_repeats(passage_ids << 32 | words.codes), _REPEAT_KINDS),
    ]
    word_counts = np.maximum(histograms[-1].sum(axis=1, keepdims=True), 1)
    return np.sqrt(np.hstack(histograms) / word_counts), passage_counts


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case and its first and last character classes as one integer."""
    case = _bools_to_ints(pc.utf8_is_lower(words)) + 2 * _bools_to_ints(
        pc.utf8_is_upper(words)
    )
    first_class = _classify_characters(pc.utf8_slice_codeunits(words, 0, 1))
    last_class = _classify_characters(pc.utf8_slice_codeunits(words, -1))
    return (case * _CHARACTER_KINDS + first_class) * _CHARACTER_KINDS + last_class


def _classify_characters(characters: pa.Array) -> np.ndarray:
    """Classify each character as uppercase, other letter, digit, prose punctuation or other."""
    masks = [
        predicate(characters)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_alpha, pc.utf8_is_digit)
    ]
    masks.append(pc.is_in(characters, pa.array(_PROSE_MARKS)))
    return np.select(
        [_bools_to_ints(mask) > 0 for mask in masks], range(len(masks)), len(masks)
    )


def _classify_repeats(passage_word_keys: np.ndarray) -> np.ndarray:
    """Label words within a passage: 0 for first occurrence, 1 for repeat, 2 for adjacent repeat."""
    repeat_types = np.ones(len(passage_word_keys), np.int64)
    repeat_types[np.unique(passage_word_keys, return_index=True)[1]] = 0
    repeat_types[1:] += passage_word_keys[1:] == passage_word_keys[:-1]
    return repeat_types


def _bools_to_ints(booleans: pa.Array) -> np.ndarray:
    return booleans.cast(pa.int64()).to_numpy()
