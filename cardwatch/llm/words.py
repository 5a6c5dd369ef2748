"""Whole-batch word splitting and hashing over Arrow text columns.

A word is a maximal run of characters other than space and the ASCII controls
9 to 13. In UTF-8 every byte of a longer character is above 127, so splitting
and lower-casing A-Z work on bytes. All functions take nulls as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; a longer single text is a block of its own.
BLOCK_BYTES = 2 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int = 0) -> np.ndarray:
    """The first ``n`` of an endless row of fixed pseudo-random 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1 << 40)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``block_bytes`` of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[pa.Table]]:
    """Groups of equal ``keys`` from rows sorted by them, even where they span batches.

    Yields the groups that each batch completes.
    """
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if not len(rows):
            continue
        new = np.zeros(len(rows) - 1, bool)
        for key in keys:
            column = rows[key].to_numpy()
            new |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(new) + 1).tolist()]
        rows = rows.combine_chunks()
        yield [rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
        rest = rows.slice(cuts[-1])
    if rest is not None:
        yield [rest]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, and the offsets at which each begins."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a block of texts: byte spans, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
        letters = self.data[place + np.repeat(self.starts, lengths)].astype(np.uint64)
        letters += np.uint64(1)
        letters *= constants(int(lengths.max()))[place]
        return mix(np.add.reduceat(letters, first))


def split_words(column: pa.Array, lower: bool = True, separators: np.ndarray = _SEPARATOR) -> Words:
    """Words of every text of a column, with A-Z lower-cased if asked.

    ``separators`` says of each byte whether it ends a word.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside[:-1]
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after)
    follows = inside.copy()
    follows[offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~follows[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's range among them.

    A text of fewer words has its whole sequence as its only run; one without
    words has none.
    """
    hashes = words.hashes()
    counts = np.diff(words.rows)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.rows[:-1] - rows[:-1], runs) + np.arange(rows[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.full(len(first), 0x51ED27, np.uint64)
    for k in range(size):
        has = length > k
        step = mix(total * np.uint64(3) + hashes[np.where(has, first + k, 0)]) if len(hashes) else total
        total = np.where(has, step, total)
    return total, rows
