"""Word hashes of many texts at once, from one pass over their UTF-8 bytes.

A word is a run of bytes that a 256-entry table maps to non-zero values.
Its hash is a polynomial over the mapped bytes, read from prefix sums, so
any prefix of a word can be hashed too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Texts are handled in blocks of about this many bytes, so that memory
# follows the longest text and not the number of rows in a batch.
BLOCK_BYTES = 1 << 19


def _fold_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for ranges in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
        table[list(ranges)] = list(ranges)
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


# Digits, letters and every non-ASCII byte belong to words; A-Z become a-z.
WORDS = _fold_table()

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        _tables[base] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """The words of a block of texts: one entry per word, in order."""

    first: int            # index of the block's first text
    count: int            # texts in the block
    data: np.ndarray      # mapped bytes of all texts, a zero after each
    text: np.ndarray      # which text of the block the word is in
    start: np.ndarray     # its first byte in ``data``
    end: np.ndarray       # the byte after its last
    hash: np.ndarray      # uint64
    sums: np.ndarray      # prefix sums of the polynomial

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes, or of the whole of shorter words."""
        return self._hash(self.start, np.minimum(self.start + length, self.end))

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers(_INVERSE, len(self.data) + 1)[start])

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word's index, hash) of every run of ``n`` words inside one text."""
        if len(self.hash) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = len(self.hash) - n + 1
        out = np.zeros(last, np.uint64)
        for i in range(n):
            out = out * np.uint64(_BASE) + self.hash[i:i + last]
        at = np.flatnonzero(self.text[:last] == self.text[n - 1:])
        return at, mix(out[at])


def hash_block(raw: bytes, first: int, lengths: list[int], table: np.ndarray) -> Block:
    """Words of ``raw``: texts of the given byte lengths, each followed by one zero byte."""
    data = table[np.frombuffer(raw, np.uint8)]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 0
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_BASE, len(data)), out=sums[1:])
    ends = np.cumsum(np.asarray(lengths, np.int64) + 1)
    block = Block(first, len(lengths), data, np.searchsorted(ends, start, "right"), start, end, start, sums)
    block.hash = block._hash(start, end)
    return block


def blocks(texts: Iterable[str | None], table: np.ndarray = WORDS) -> Iterator[Block]:
    """The words of ``texts``, in blocks of whole texts; a null text has no words."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1]) + 1
        if size >= BLOCK_BYTES:
            yield hash_block(b"\0".join(held) + b"\0", first, [len(x) for x in held], table)
            first, held, size = first + len(held), [], 0
    if held:
        yield hash_block(b"\0".join(held) + b"\0", first, [len(x) for x in held], table)
