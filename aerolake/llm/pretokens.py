r"""Pre-tokenize UTF-8 bytes into the words that a byte-level BPE encodes independently.

Implements the byte-level split pattern with array operations, avoiding a Python string per word::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex, pre_tokenizers

# Suffixes that form a separate pre-token together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_SURROGATES = slice(0xD800, 0xE000)
_PLANE = 0x10000


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Built with the ``tokenizers`` library because its Unicode version defines what a letter is.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    class_table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for plane_start in range(0, len(code_points), _PLANE):
            plane = (
                code_points[plane_start : plane_start + _PLANE]
                .tobytes()
                .decode("utf-32-le")
            )
            for _, (start, end) in splitter.pre_tokenize_str(plane):
                class_table[plane_start + start : plane_start + end] = char_class
    return class_table


def word_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    class_table: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the start offset of each word in ``data``, followed by the last word's end offset.

    Args:
        class_table: the result of :func:`character_classes`.
        special_tokens: strings always treated as a single word, such as ``<|endoftext|>``.
    """
    special_spans = _find_spans(special_tokens, data, text_offsets)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[np.array(special_spans, np.int64)] = True

    byte_classes = _classify_bytes(data, class_table)
    class_changes = byte_classes[1:] != byte_classes[:-1]
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= class_changes & (data[:-1] != ord(" "))

    # Split off the last whitespace character before a word: a space is attached to the word, while
    # any other whitespace becomes its own pre-token.
    last_whitespace = np.flatnonzero(
        class_changes & (byte_classes[:-1] == _BLANK) & ~is_boundary[1:-1]
    )
    while (is_continuation := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    return np.flatnonzero(is_word_start)


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    byte_classes = class_table[:256].take(data)
    non_ascii = np.flatnonzero(data > 0x7F)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        class_table[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return byte_classes


def _find_spans(
    strings: Collection[bytes], data: np.ndarray, text_offsets: np.ndarray
) -> list[tuple[int, int]]:
    """Return the spans of the leftmost-longest matches of ``strings`` within each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    if not strings or not pattern.search(data):
        return []
    bounds = pairwise(text_offsets.tolist())
    return [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(data, start, end)
    ]
