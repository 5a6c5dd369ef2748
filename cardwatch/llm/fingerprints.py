"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into phrases of a few characters where
only the characters nearby decide about a cut. Each phrase gets a name, the
names are parsed again, and so on. Equal passages therefore break into the same
phrases apart from a few at their ends, wherever they stand in a text, and the
least hashes over the phrase names of some levels estimate how much two texts
share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.words import constants, mix, text_blocks, text_bytes

# Levels of phrases, each about three times as long as the one below; the
# last LEVELS_USED of them are compared.
LEVELS, LEVELS_USED = 5, 3
SKETCH = 96


def _join_runs(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of one name by a name for the run, so that neighbours differ."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[rows[:-1][rows[:-1] < len(names)]] = True
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(names))).astype(np.uint64)
    joined = names[first]
    many = length > 1
    joined[many] = mix(joined[many] * np.uint64(3) + length[many])
    return joined, np.searchsorted(first, rows)


def _toss(labels: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A coin-tossing step: the lowest bit in which a label differs from the one before, and its value.

    At the positions ``begins`` a text starts, which has nothing before it.
    """
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[begins] = ~labels[begins]
    differs = labels ^ before
    lowest = differs & (~differs + np.uint64(1))
    place = np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.uint64)
    return 2 * place + ((labels >> place) & np.uint64(1))


def parse(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of phrases: their names, and the range of each text among them.

    ``rows`` are the offsets of the texts in ``names``. Cuts stand before local
    minima of the tossed labels, so a phrase has at least two names unless it
    begins a text.
    """
    if not len(names):
        return names, rows
    names, rows = _join_runs(names, rows)
    begins = rows[:-1][rows[:-1] < rows[1:]]
    labels = _toss(_toss(_toss(names, begins), begins), begins)
    cut = np.zeros(len(names), bool)
    cut[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    cut[rows[1:][rows[:-1] < rows[1:]] - 1] = False  # the last name of a text has no neighbour to be less than
    cut[begins] = True
    first = np.flatnonzero(cut)
    place = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
    phrases = mix(np.add.reduceat(mix(names) * (constants(int(place.max()) + 1, seed=3)[place]), first))
    return phrases, np.searchsorted(first, rows)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """A hexadecimal fingerprint of each text; a null is an empty text, whose fingerprint is all zeros.

    It starts with a 16-digit digest of the text, then has two digits for each
    of the ``SKETCH`` least hashes.
    """
    data, rows = text_bytes(texts)
    names, ranges = constants(256, seed=5)[data], rows
    sketch = np.full((SKETCH, len(texts)), np.iinfo(np.uint64).max)
    factors = constants(SKETCH, seed=9) | np.uint64(1)
    for level in range(LEVELS):
        names, ranges = parse(names, ranges)
        # A text too short for the upper levels is known by its lower phrases.
        some = np.flatnonzero(np.diff(ranges) > 0)
        if level >= LEVELS - LEVELS_USED and len(some):
            marked = mix(names + np.uint64(level))
            for k, factor in enumerate(factors):
                least = np.minimum.reduceat(marked * factor, ranges[some])
                sketch[k, some] = np.minimum(sketch[k, some], least)
    raw, short = data.tobytes(), ((mix(sketch) >> np.uint64(56)).astype(np.uint8).T)
    return [hashlib.blake2b(raw[a:b], digest_size=8).hexdigest() + row.tobytes().hex() if b > a
            else "0" * (16 + 2 * SKETCH) for a, b, row in zip(rows, rows[1:], short, strict=False)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``{text column: fingerprint column}``.

    Other columns are kept. The first text column decides how rows are
    blocked, so it should be the longest.
    """
    kept = [f for f in docs.schema.fields if f.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{name}` string" for name in columns.values()])
    first = next(iter(columns))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, first):
            prints = [pa.array(fingerprint_texts(batch.column(text)), pa.string()) for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *prints],
                                             [*(f.name for f in kept), *columns.values()])
    return docs.mapInArrow(rows, schema)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, from 0 to 1."""
    def hashes(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(17), F.lit(15 + 2 * SKETCH), F.lit(2)),
                           lambda at: F.substring(x, at, F.lit(2)))
    equal = F.aggregate(F.zip_with(hashes(a), hashes(b), lambda x, y: (x == y).cast("int")), F.lit(0),
                        lambda n, x: n + x) / SKETCH
    # One in 256 hashes agrees by chance.
    return F.when(a == b, 1.0).otherwise(F.greatest((equal - 1 / 256) / (1 - 1 / 256), F.lit(0.0)))
