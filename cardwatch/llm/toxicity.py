"""Toxicity scores from a learned lexicon, its misspellings and their context.

Terms that mark toxic texts are learned from labelled ones, as whole words and
as word stems. An automaton then finds them in every text, misspelled ones
too (see :mod:`cardwatch.llm.misspellings`). A hit with quotation marks around
its window of words counts as quotation, others as abuse, and a logistic model
over these counts gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.misspellings import MISSPELLED, STEM, TermAutomaton, compile_terms
from cardwatch.llm.words import Words, shingle_hashes, split_words, text_blocks
from cardwatch.session import data_path, materialize

# Labelled texts that lexicon and weights are learned from, at most.
SAMPLE_ROWS = 20_000
# What a misspelled term counts, next to a well-spelled one.
MISSPELLED_SHARE = 0.8
STEM_BYTES = range(4, 9)
# Words on either side of a hit that its context score looks at.
WINDOW = 6

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _bare(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words without ASCII punctuation around them."""
    starts, ends = words.starts.copy(), words.ends.copy()
    left = np.arange(len(starts))
    while len(left):
        left = left[(starts[left] < ends[left])]
        left = left[_PUNCTUATION[words.data[starts[left]]]]
        starts[left] += 1
    right = np.arange(len(starts))
    while len(right):
        right = right[(starts[right] < ends[right])]
        right = right[_PUNCTUATION[words.data[ends[right] - 1]]]
        ends[right] -= 1
    return starts, ends


def _quoted(words: Words, hits: np.ndarray) -> np.ndarray:
    """Whether a quotation opens in the window before each hit and closes in the one after it."""
    rows = np.searchsorted(words.rows, hits, side="right") - 1
    quoted = np.zeros(len(hits), bool)
    for k, (hit, row) in enumerate(zip(hits, rows, strict=True)):
        first, last = max(hit - WINDOW, words.rows[row]), min(hit + WINDOW, words.rows[row + 1] - 1)
        before = words.data[words.starts[first]:words.starts[hit] + 1].tobytes()
        after = words.data[words.ends[hit] - 1:words.ends[last]].tobytes()
        quoted[k] = (before.count(b'"') % 2 == 1 and b'"' in after) or any(
            before.rfind(o) > before.rfind(c) and c in after for o, c in _QUOTES)
    return quoted


_QUOTES = [tuple(mark.encode() for mark in pair) for pair in ("“”", "«»", "„“")]


def hit_counts(texts: pa.Array, automaton: TermAutomaton) -> np.ndarray:
    """Per text the logarithms of one plus its hits: words, stems, and quoted hits of any kind.

    A misspelled term counts as ``MISSPELLED_SHARE`` of a word. Labelled texts
    hold too few of them to learn a weight of their own.
    """
    words = split_words(texts)
    kinds = automaton.match(words.data, *_bare(words))
    hits = np.flatnonzero(kinds)
    kind = np.where(_quoted(words, hits), 2, np.where(kinds[hits] == STEM, 1, 0))
    counts = np.zeros((len(words.rows) - 1, 3))
    np.add.at(counts, (np.searchsorted(words.rows, hits, side="right") - 1, kind),
              np.where(kinds[hits] == MISSPELLED, MISSPELLED_SHARE, 1.0))
    return np.log1p(counts)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word and stem occurs, summed over a partition's rows."""
    for batch in text_blocks(batches):
        words = split_words(batch.column("text"))
        starts, ends = _bare(words)
        data, toxic = words.data.tobytes(), batch.column("toxic").to_pylist()
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for row, label in enumerate(toxic):
            own = {data[a:b] for a, b in zip(starts[words.rows[row]:words.rows[row + 1]],
                                             ends[words.rows[row]:words.rows[row + 1]], strict=True)}
            counts[label].update((w, False) for w in own if len(w) > 2)
            counts[label].update({(w[:n], True) for w in own for n in STEM_BYTES if len(w) > n})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in terms], pa.binary()), pa.array([s for _, s in terms], pa.bool_()),
             *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))],
            ["term", "stem", "toxic", "other"])


def choose_terms(counts: list[tuple[bytes, bool, int, int]], n_toxic: int, n_other: int,
                 n_terms: int) -> tuple[list[str], list[str]]:
    """Words and stems that mark toxic texts, from ``(term, is stem, toxic texts, other texts)`` rows.

    A term must be too lopsided for chance among ``n_terms`` tried ones. A stem
    is taken only if it covers clearly more than any single word or longer stem
    with the same beginning.
    """
    if not n_toxic:
        return [], []
    share = n_toxic / (n_toxic + n_other)

    def surprise(toxic: int, other: int) -> float:
        n = toxic + other
        return toxic * math.log(toxic / (n * share)) + (other * math.log(other / (n * (1 - share))) if other else 0)

    strong = sorted(((surprise(t, o), term, stem, t) for term, stem, t, o in counts
                     if t > 9 * o and surprise(t, o) > math.log(n_terms) + 2), key=lambda x: (-x[0], -len(x[1]), x[1]))
    words: list[bytes] = []
    stems: list[bytes] = []
    for _, term, stem, toxic in strong:
        if any(term.startswith(s) for s in stems) or stem and any(w.startswith(term) for w in words):
            continue
        if stem and any(toxic < 1.1 * t and len(x) > len(term) and x.startswith(term) for _, x, _, t in strong):
            continue
        try:
            term.decode()
        except UnicodeDecodeError:
            continue
        (stems if stem else words).append(term)
    return [w.decode() for w in words], [s.decode() for s in stems]


@dataclass
class ToxicityModel:
    """The lexicon's automaton, a weight for each kind of hit, and a constant."""

    words: list[str]
    stems: list[str]
    automaton: TermAutomaton
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(hit_counts(texts, self.automaton) @ self.weights[:-1] + self.weights[-1])))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards abuse counting and quotation not."""
    belief = np.array([5.0, 5.0, 0.0, -3.0])
    x, w = np.column_stack([x, np.ones(len(x))]), belief.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.5 * (w - belief)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)), slope)
    return w


def _first_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        hashes, rows = shingle_hashes(split_words(batch.column("text")), 3)
        least = [int(hashes[a:b].min() >> np.uint64(1)) if b > a else -1 for a, b in zip(rows, rows[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())],
                                         [*batch.schema.names, "shingle"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from the texts of at most ``sample_rows`` labelled ids.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null is no label). The ids are
    those with the least hash, chosen before any text is read. Texts that
    share their least shingle count once, so copies of one text cannot make its
    words terms. Without toxic texts every score is low.
    """
    chosen = (labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                    .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
                    .orderBy(F.xxhash64(F.lit("toxicity"), "doc_id"), "doc_id").limit(sample_rows))
    sample = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(materialize(chosen, "chosen-labels")), "doc_id")
    sample = materialize(sample.mapInArrow(_first_shingle, "doc_id long, text string, toxic int, shingle long")
                               .dropDuplicates(["shingle", "toxic"]), "labelled-sample")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    terms = (sample.mapInArrow(_term_counts, "term binary, stem boolean, toxic long, other long")
                   .groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    terms = materialize(terms, "term-counts")
    n_terms = terms.count()
    # A term's surprise is at most toxic * ln(all texts / toxic texts), so rarer ones need not be looked at.
    least = (math.log(n_terms) + 2) / max(math.log(sum(n.values()) / n[1]), 1e-9) if n.get(1) else math.inf
    strong = terms.where((F.col("toxic") > 9 * F.col("other")) & (F.col("toxic") >= F.lit(least)))
    words, stems = choose_terms([(bytes(r[0]), *r[1:]) for r in strong.collect()], n.get(1, 0), n.get(0, 0), n_terms)
    automaton = compile_terms(words, stems)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            x = hit_counts(batch.column("text"), automaton)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(c) for c in x.T)], list("yabc"))
    rows = sample.mapInArrow(counted, "y int, a double, b double, c double").toArrow()
    data = np.column_stack([rows[c].to_numpy() for c in "yabc"]).astype(float)
    return ToxicityModel(words, stems, automaton, _fit(data[:, 1:], data[:, 0]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row; a null text is an empty one."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))],
                                             ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, score double")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out, by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(data_path(data_dir, "documents")).select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(data_path(data_dir, "labels")).where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
