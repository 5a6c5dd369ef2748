"""Statistics of whole texts for the quality classifier, a block of texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cardwatch.llm.words import shingle_hashes, split_words

NAMES = ("log_words", "word_length", "upper", "digits", "symbols", "exclaims", "pipes", "marks", "non_ascii",
         "lines", "distinct_words", "same_as_before", "repeated_phrases", "long_words", "short_words")

_KINDS = np.zeros((6, 256), bool)
_KINDS[0, 65:91] = True
_KINDS[1, 48:58] = True
_KINDS[2, [ord(c) for c in "#*$%&<>@^~_=+\\{}[]"]] = True
_KINDS[3, [ord(c) for c in "!?"]] = True
_KINDS[4, ord("|")] = True
_KINDS[5, [ord(c) for c in ".,;:'\"()-"]] = True


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for every text, in the order of ``NAMES``; zeros for a null or wordless one."""
    words = split_words(texts, lower=False)
    counts = np.diff(words.rows)
    out = np.zeros((len(counts), len(NAMES)))
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    first, n = words.rows[some], counts[some]
    lengths = words.ends - words.starts
    chars = np.add.reduceat(lengths, first)
    begins = words.starts[first]

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, begins, dtype=np.int64)

    hashes = words.hashes()
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first] = False
    phrases, rows = shingle_hashes(words, 3)
    columns = [np.log1p(n), chars / n, *(per_text(kind[words.data]) / chars for kind in _KINDS),
               per_text(words.data > 127) / chars, per_text(words.data == 10) / n,
               np.array([len(np.unique(hashes[a:a + k])) for a, k in zip(first, n, strict=True)]) / np.sqrt(n) / 10,
               np.add.reduceat(same, first, dtype=np.int64) / n,
               np.array([1 - len(np.unique(phrases[rows[i]:rows[i + 1]])) / (rows[i + 1] - rows[i]) for i in some]),
               np.add.reduceat(lengths > 14, first, dtype=np.int64) / n,
               np.add.reduceat(lengths < 3, first, dtype=np.int64) / n]
    out[some] = np.stack(columns, axis=1)
    return out
