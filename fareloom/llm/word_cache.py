"""Word-level tokenization cache that avoids re-encoding repeated words.

The byte-level BPE pre-tokenizer always splits before a space adjacent to a visible character, and
between a letter or digit and any following punctuation or line break. Text can therefore be split
at these boundaries and encoded piece by piece without changing its token IDs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareloom.llm.arrays import (
    bounded_slices,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
)

MAX_CACHED_WORDS = 1_500_000
MAX_CACHED_BYTES = 64 * 1024 * 1024
TEXT_BYTES_PER_STEP = 2 * 1024 * 1024
# Cache misses are encoded as Python objects, which use far more memory than the raw text.
NEW_BYTES_PER_CALL = 128 * 1024

_HASH_WEIGHTS = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)
_ENTRY_BITS = np.uint64(2**32 - 1)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking boundaries that no token can span."""
    is_visible = data - 0x21 < 0x5E
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = data[1:] == 0x20
    is_boundary[1:-1] &= is_visible[:-1] | np.append(is_visible[2:], False)
    return is_boundary


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Extend :func:`find_safe_boundaries` to split words from trailing punctuation or newlines."""
    is_alnum = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_delimiter = (data < 0x80) & ~is_alnum
    # U+00C0-027F are letters, except for the multiplication and division signs.
    latin_offsets = np.flatnonzero(data[:-1] - 0xC3 < 7) + 1
    is_alnum[latin_offsets] = (data[latin_offsets - 1] > 0xC3) | (
        data[latin_offsets] | 0x20 != 0xB7
    )
    is_boundary = find_safe_boundaries(data)
    is_boundary[1:-1] |= is_alnum[:-1] & is_delimiter[1:]
    is_boundary[1:-1] |= (data[:-1] - 0x21 < 0x5E) & (data[1:] == 0x0A)
    return is_boundary


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word into the upper 32 bits of a uint64, reserving the rest for an entry index."""
    data, offsets = flatten_bytes(words)
    positions = np.arange(len(data), dtype=np.int32).astype(np.uint8)
    positions -= np.repeat(offsets[:-1].astype(np.uint8), np.diff(offsets))
    terms = _HASH_WEIGHTS[positions]
    terms *= data
    return np.add.reduceat(terms, offsets[:-1]) & ~_ENTRY_BITS


class _StringPool:
    """Indexed pool of byte strings that supports appending without copying existing entries."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = bytearray(4)

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._bounds += (
            (len(self._data) + offsets[1:] * data.itemsize).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.binary(), len(self._bounds) // 4 - 1, buffers
        ).take(indices)


class WordCache:
    """Text encoder that wraps ``encode_words`` with a bounded cache of token IDs per word."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = _StringPool()
        self._ids = _StringPool()
        self._uses = np.zeros(0, np.int32)
        # Lookup keys in ascending order, each packing a word's hash and its entry index.
        self._index = np.zeros(0, np.uint64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        encoded_batches = [pa.array([], pa.list_(pa.int32()))]
        for _, batch in bounded_slices(texts, TEXT_BYTES_PER_STEP):
            encoded_batches.append(self._encode_step(batch))
        # Arrow's memory pool would otherwise retain the memory used by intermediate arrays.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(encoded_batches)

    def _encode_step(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        entries = self._enter(unflatten_bytes(data, boundaries))
        packed_ids, word_offsets = flatten_bytes(self._ids.take(entries))
        self._evict()
        token_ids = packed_ids.view(np.int32)
        return unflatten_lists(
            token_ids,
            word_offsets[np.searchsorted(boundaries, offsets)] // token_ids.itemsize,
        )

    def _enter(self, words: pa.Array) -> np.ndarray:
        """Return each word's entry index, encoding and inserting any cache misses."""
        dict_encoded = words.dictionary_encode()
        hashes = _hashes(dict_encoded.dictionary)
        entries = self._find(dict_encoded.dictionary, hashes)
        self._uses[entries[entries >= 0]] += 1
        if len(misses := np.flatnonzero(entries < 0)):
            entries[misses] = len(self._uses) + np.arange(len(misses))
            new_words = dict_encoded.dictionary.take(misses)
            token_ids, offsets = flatten_lists(
                pa.concat_arrays(list(self._encode_new(new_words)))
            )
            self._ids.extend(token_ids.to_numpy().astype(np.int32, copy=False), offsets)
            self._words.extend(*flatten_bytes(new_words))
            self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
            keys = np.sort(hashes[misses] | entries[misses].astype(np.uint64))
            self._index = np.insert(
                self._index, np.searchsorted(self._index, keys), keys
            )
        return entries[dict_encoded.indices.to_numpy()]

    def _find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or -1 on a miss. Hash collisions count as misses."""
        entries = np.full(len(words), -1, np.int32)
        if len(self._index):
            order = np.argsort(hashes)
            positions = np.searchsorted(self._index, hashes[order])
            entries[order] = self._index.take(positions, mode="clip") & _ENTRY_BITS
            is_mismatch = pc.not_equal(self._words.take(entries), words)
            entries[is_mismatch.to_numpy(zero_copy_only=False)] = -1
        return entries

    def _encode_new(self, words: pa.Array) -> Iterator[pa.Array]:
        for _, batch in bounded_slices(words.view(pa.string()), NEW_BYTES_PER_CALL):
            yield self._encode_words(batch.to_numpy(zero_copy_only=False).tolist())

    def _evict(self) -> None:
        """Evict the least frequently used half of the cache until it is within its size limits."""
        while (
            len(self._uses) > self._capacity
            or self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES
        ):
            top_entries = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            words = self._words.take(top_entries)
            token_ids = self._ids.take(top_entries)
            self._words, self._ids = _StringPool(), _StringPool()
            self._words.extend(*flatten_bytes(words))
            self._ids.extend(*flatten_bytes(token_ids))
            self._uses = self._uses[top_entries]
            hashes = np.empty_like(self._index)
            hashes[self._index & _ENTRY_BITS] = self._index & ~_ENTRY_BITS
            self._index = np.sort(
                hashes[top_entries] | np.arange(len(top_entries), dtype=np.uint64)
            )
