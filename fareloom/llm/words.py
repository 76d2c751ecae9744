"""Utilities for splitting text into words and shingles."""

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from fareloom.llm.arrays import sizes_to_offsets, unflatten_bytes, flatten_bytes

SHINGLE_SEED = 42
_SHINGLES_PER_ARRAY = 65_535


class Words(NamedTuple):
    """Words from a batch of texts, flattened into a single array."""

    values: pa.Array
    # Word offset of each text, followed by the total word count.
    bounds: np.ndarray
    # Byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


def split_words(texts: pa.Array, wide_punctuation: bool = False) -> Words:
    """Split texts into maximal runs of ASCII letters, digits and non-ASCII characters.

    With ``wide_punctuation``, the Latin-1, general and CJK punctuation blocks also delimit words.
    """
    data, offsets = flatten_bytes(texts)
    is_word_byte = (
        ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )
    if wide_punctuation:
        is_word_byte[_wide_punctuation(data)] = False

    # True where the bytes on both sides of an offset belong to the same word.
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    values = unflatten_bytes(data[is_word_byte], sizes_to_offsets(ends - starts)).view(
        pa.string()
    )
    return Words(values, np.searchsorted(starts, offsets), starts, ends)


def _wide_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the offsets of all UTF-8 bytes encoding U+0080-00BF, U+2000-203F and U+3000-303F."""
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data | 1 == 0xE3)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    return np.concatenate(
        [
            two_byte_starts,
            two_byte_starts + 1,
            three_byte_starts,
            three_byte_starts + 1,
            three_byte_starts + 2,
        ]
    )


def shingle_hashes(text: bytes, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield XXH64 hashes of space-joined word shingles, in arrays whose length fits in 16 bits.

    Words are split only on ASCII whitespace, and only A-Z are lowercased. Duplicates are included.
    Text with fewer than ``shingle_size`` words yields one shingle; text with no words yields none.
    """
    words = text.lower().split()
    length = min(shingle_size, len(words))
    num_shingles = len(words) - length + 1 if words else 0
    for start in range(0, num_shingles, _SHINGLES_PER_ARRAY):
        end = min(start + _SHINGLES_PER_ARRAY, num_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : end + i] for i in range(length)))
        )
        yield np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", end - start
        )
