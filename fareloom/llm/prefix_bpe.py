"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that it re-encodes to the same two tokens. Each prefix of a piece therefore has one valid last
token: the one that ends there and is compatible with the last token of the preceding prefix. A
forward pass fills this table, and backtracking recovers the encoding. Appending bytes only adds
entries, and the running time is linear even for multi-megabyte pieces.
"""

import base64
import math
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex

from fareloom.llm.arrays import (
    sizes_to_offsets,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
)
from fareloom.llm.word_cache import find_safe_boundaries

# GPT-2 style pre-tokenization pattern. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for the last token of the empty prefix.
START = -1

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Below this many unfinished pieces, a vectorized step per byte is not worth the overhead.
_SMALL_BATCH_PIECES = 32
_ID_BITS = 21
_SLOT_BITS = 20


class _PairCache:
    """Bounded memoization of a function of two ids, with scalar and vectorized lookups."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        # An LRU entry takes about 250 bytes, compared with 8 for an array slot.
        self.one = lru_cache(1 << 14)(function)
        # Each slot packs both arguments and the result into one int64.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int64)

    def many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left + 2) << _ID_BITS | right
        slot_idx = keys * 0x61C8864680B583EB >> 64 - _SLOT_BITS
        entries = self._slots[slot_idx]
        if len(misses := np.flatnonzero(entries >> _ID_BITS != keys)):
            new_keys, unique_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            results = map(
                self._function,
                left[misses[unique_idx]].tolist(),
                right[misses[unique_idx]].tolist(),
            )
            entries[misses] = (new_keys << _ID_BITS | np.fromiter(results, np.int64))[
                inverse
            ]
            self._slots[slot_idx[misses]] = entries[misses]
        return entries & (1 << _ID_BITS) - 1


def _longest_suffix(text: bytes, lookup: Mapping[bytes, int]) -> int:
    return next(
        (lookup[text[i:]] for i in range(len(text)) if text[i:] in lookup), START
    )


class Vocabulary:
    """A BPE vocabulary loaded from a rank file with one base64-encoded token and its id per line.

    An Aho-Corasick automaton enumerates the tokens ending at each byte, longest first. Its state is
    the longest suffix of the input so far that is a prefix of some token.
    """

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._bytes = {rank: token for token, rank in self._ranks.items()} | {
            START: b""
        }
        tokens = list(map(self._bytes.get, range(max(self._bytes) + 1)))
        self._table = pa.array(tokens, pa.binary())
        self._sizes = np.diff(flatten_bytes(self._table)[1])
        self._shorter = np.array(
            [_longest_suffix((t or b"")[1:], self._ranks) for t in tokens]
        )

        prefixes = sorted(
            {token[:size] for token in self._ranks for size in range(len(token) + 1)}
        )
        if max(len(prefixes), len(tokens)) + 2 >= 1 << _ID_BITS:
            raise ValueError(
                "The vocabulary has over two million ids or token prefixes."
            )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._longest = np.array(
            [_longest_suffix(prefix, self._ranks) for prefix in prefixes]
        )
        self._step = _PairCache(
            lambda state, byte: _longest_suffix(prefixes[state] + bytes([byte]), states)
        )
        self._may_follow = _PairCache(self._stay_apart)
        self._reach = max(map(len, self._ranks))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenated bytes of two tokens yields the same pair."""
        tokens = [token for token in (self._bytes[left], self._bytes[right]) if token]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens

    def extend(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Extend ``last_tokens`` in place so that entry ``n`` is the last token of ``piece[:n]``.

        Pass ``[START]`` to start from scratch, or the table of any prefix of the piece to resume.
        """
        state, filled = 0, len(last_tokens) - 1
        for pos in range(max(filled - self._reach, 0), len(piece)):
            state = self._step.one(state, piece[pos])
            if pos >= filled:
                token = self._longest.item(state)
                while not self._may_follow.one(
                    last_tokens[-self._sizes.item(token)], token
                ):
                    token = self._shorter.item(token)
                last_tokens.append(token)
        return last_tokens

    def _fill_tables(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token at each byte of a batch of pieces (vectorized :meth:`extend`)."""
        last_tokens = np.full(len(data) + 1, START)
        starts = offsets[:-1]
        ends = offsets[1:]
        states = 0 * offsets[1:]
        column = 0
        while len(starts) >= _SMALL_BATCH_PIECES:
            positions = starts + column
            states = self._step.many(states, data[positions])
            tokens = self._longest[states]
            while len(positions):
                last_tokens[positions], sizes = tokens, self._sizes[tokens]
                prev_tokens = np.where(
                    sizes > column, START, last_tokens[positions - sizes]
                )
                incompatible = np.flatnonzero(
                    self._may_follow.many(prev_tokens, tokens) == 0
                )
                positions = positions[incompatible]
                tokens = self._shorter[tokens[incompatible]]
            column += 1
            active = np.flatnonzero(starts + column < ends)
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        for start, end in zip(starts, ends):
            partial_table = [START, *last_tokens[start : start + column].tolist()]
            last_tokens[start:end] = self.extend(
                partial_table, data[start:end].tobytes()
            )[1:]
        return last_tokens[:-1]

    def read_back(self, last_tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Backtrack through each piece's table and return the index of every token's last byte."""
        is_end = np.zeros(len(last_tokens), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return np.flatnonzero(is_end)

    def encode_all(self, texts: list[str]) -> pa.Array:
        """Encode each text as a list of token ids. A piece in the vocabulary maps to its own id."""
        pieces_per_text = list(map(_SPLIT_REGEX.findall, texts))
        pieces = list(map(str.encode, chain.from_iterable(pieces_per_text)))
        data, offsets = flatten_bytes(pa.array(pieces, pa.binary()))
        last_tokens = self._fill_tables(data, offsets)
        piece_ids = np.fromiter(map(self._ranks.get, pieces, repeat(START)), np.int64)
        last_tokens[offsets[1:][piece_ids != START] - 1] = piece_ids[piece_ids != START]
        ends = self.read_back(last_tokens, offsets)
        text_offsets = offsets[sizes_to_offsets(list(map(len, pieces_per_text)))]
        return unflatten_lists(
            last_tokens[ends].astype(np.int32), np.searchsorted(ends, text_offsets)
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, list_offsets = flatten_lists(id_lists)
        tokens = self._table.take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("A token id is not in the vocabulary.")
        data, byte_offsets = flatten_bytes(tokens)
        return unflatten_bytes(data, byte_offsets[list_offsets])

    def edit(
        self, ids: list[int], start: int | None, end: int | None, replacement: str
    ) -> list[int]:
        """Return the ids after replacing a character range, re-encoding only the affected words."""
        tokens = [self._bytes[token] for token in ids]
        original = b"".join(tokens)
        text = original.decode()
        start = len(text) if start is None else max(start, 0)
        byte_start, byte_end = (
            len(text[:pos].encode()) for pos in (start, max(start, end or 0))
        )

        # A boundary remains safe if the edit touches neither its space nor the two adjacent bytes.
        boundaries = np.flatnonzero(
            find_safe_boundaries(np.frombuffer(original, np.uint8))
        )
        left = boundaries[boundaries < byte_start - 1].max(initial=0)
        right = boundaries[boundaries > byte_end].min(initial=len(original))
        token_start, token_end = np.searchsorted(
            sizes_to_offsets([len(token) for token in tokens]), [left, right]
        )
        edited_text = (
            original[left:byte_start].decode()
            + replacement
            + original[byte_end:right].decode()
        )
        return (
            ids[:token_start]
            + self.encode_all([edited_text])[0].as_py()
            + ids[token_end:]
        )
