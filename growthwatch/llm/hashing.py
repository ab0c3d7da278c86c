"""Hashes of bytes, words and word runs for whole Arrow batches of texts at once.

All functions work on blocks: the UTF-8 bytes of several texts in one array,
with the offsets where each text starts. A prefix polynomial hash of the block
gives the hash of any byte span in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 19

# One random 64-bit value per byte value, so that hashes do not depend on byte order.
BYTE_VALUES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space and all other ASCII characters that are no letters or digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; those for common block sizes are kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, BLOCK_BYTES * 2), base % 2**64, U64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if count <= BLOCK_BYTES * 2:
            _powers[base] = have
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


class PrefixHash:
    """Polynomial prefix hash of a byte array; ``span`` hashes any spans of it."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        self.inverse = powers(pow(base, -1, 2**64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_VALUES[data] * powers(base, len(data)), out=self.sums[1:])

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends))

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes that are equal for equal spans, but not spread over all bits."""
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` bytes, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


@dataclass
class Block:
    """Texts ``first`` .. ``first + len(offsets) - 1`` of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes; a longer text is a block of its own. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Words of a block in order: hash, text number in the block, start and end byte."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefix: PrefixHash


def words(block: Block, between: np.ndarray = SPACE) -> Words:
    """Words are runs of bytes that are not ``between`` words: by default blanks, tabs and line ends. A-Z count as a-z."""
    data, offsets = LOWER[block.data], block.offsets
    inside = ~between[data]
    follows, goes_on = np.zeros(len(data), bool), np.zeros(len(data), bool)
    follows[1:], goes_on[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    follows[edges], goes_on[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~follows), np.flatnonzero(inside & ~goes_on) + 1
    prefix = PrefixHash(data)
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(prefix.span(starts, ends), text, starts, ends, prefix)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word (runs may cross texts)."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, U64)
    for k in range(length):
        total += hashes[k : k + count] * U64(pow(BASE, k + 1, 2**64))
    return mix(total)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, in a row."""
    sizes = np.maximum(ends - starts, 0)
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class HashIndex:
    """Finds 64-bit hashes in a table of distinct ones."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], U64(2**64 - 1))
        self.shift = U64(64 - max(1, len(hashes).bit_length()))
        self.first = np.searchsorted(self.hashes[:-1] >> self.shift, np.arange((1 << (64 - int(self.shift))) + 1, dtype=U64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the table, or -1."""
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        later = np.flatnonzero(self.hashes[at] < hashes)
        while len(later):
            at[later] += 1
            later = later[self.hashes[at[later]] < hashes[later]]
        found = np.full(len(hashes), -1, np.int64)
        hit = (self.hashes[at] == hashes) & (at < len(self.order))
        found[hit] = self.order[at[hit]]
        return found
