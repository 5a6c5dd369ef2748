"""Ranked lexical search by the Best Position Algorithm.

One pass over the texts writes, for every document, how often it holds each
term of the queries. A task then ranks a block of documents at a time. For
each query term it has the block's impact list: the documents by descending
share that the term adds to a score. The lists are read from the top, and each
document met is scored at once by direct access to its other terms. Every list
remembers up to which position all of its documents have been met, in
whatever way. No document further down can score above the sum of the impacts
at these positions, so reading stops once that sum is below the k-th best
score. It must be strictly below, as equal scores are ranked by ``doc_id``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.words import split_words, text_blocks
from cardwatch.session import data_path, materialize

# Queries ranked in one pass over the documents.
QUERY_BLOCK = 10_000
# Term counts that a task ranks at once.
BLOCK_POSTINGS = 2_000_000
# Positions read from each impact list before the stopping test, at first.
FIRST_STEP = 64
# Groups that one query's candidates are ranked in before the last ranking.
RANK_GROUPS = 64

_BETWEEN_TERMS = np.ones(256, bool)
_BETWEEN_TERMS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_NO_ID = np.iinfo(np.int64).min


def split_terms(texts: pa.Array):
    """Terms of every text: runs of ASCII letters, digits and all other characters outside ASCII, A-Z lower-cased."""
    return split_words(texts, separators=_BETWEEN_TERMS)


def _counted_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which of ``terms`` (sorted hashes) it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for batch in text_blocks(batches):
            words = split_terms(batch.column("text"))
            hashes, n = words.hashes(), np.diff(words.rows)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            found = np.flatnonzero(wanted[at] == hashes)
            doc = np.repeat(np.arange(len(n)), n)[found]
            keys, tf = np.unique(doc * len(wanted) + at[found], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(n) + 1) * len(wanted)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(keys % len(wanted), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(tf, pa.int32()))], ["doc_id", "n", "terms", "tfs"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id long, n long, terms array<int>, tfs array<int>")


def _document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(n_terms, np.int64)
        for batch in batches:
            df += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(df[held])], ["term", "df"])
    rows = counted.select("terms").mapInArrow(summed, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = np.zeros(n_terms, np.int64)
    for term, n in rows.collect():  # at most one row per query term
        df[term] = n
    return df


class ImpactLists:
    """A block of documents with, per term, its impact list and direct access by document.

    ``first`` says where a document's own terms begin, ``term`` and ``impact``
    what they are and add to its score, in order of documents. ``place`` is each
    entry's position among all impact lists, which lie one after another.
    """

    def __init__(self, rows: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        counts = np.bincount(rows, minlength=rows[-1] + 1 if len(rows) else 0)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.term, self.impact = term, impact
        order = np.lexsort((rows, -impact, term))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed, self.listed_impact = rows[order], impact[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=n_terms))])

    def best(self, wanted: np.ndarray, doc_ids: np.ndarray, k: int,
             top: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``top`` and this block for a query of ``wanted`` terms, as scores and ids."""
        begins, ends = self.ends[wanted], self.ends[wanted + 1]
        some = begins < ends
        begins, ends = begins[some], ends[some]
        asked = np.zeros(len(self.ends), bool)
        asked[wanted] = True
        met, seen = np.zeros(len(self.first), bool), np.zeros(len(self.listed) + 1, bool)
        seen[-1] = True
        upto, at, step = begins.copy(), begins.copy(), FIRST_STEP
        while True:
            # Nothing unseen scores above the impacts at the last positions seen without a gap.
            bound = self.listed_impact[np.maximum(upto - 1, begins)][upto < ends].sum()
            if (upto >= ends).all() or len(top[0]) == k and bound < top[0][-1]:
                return top
            read = np.concatenate([self.listed[a:min(a + step, b)] for a, b in zip(at, ends, strict=True)])
            at, step = np.minimum(at + step, ends), 2 * step
            new = np.unique(read[~met[read]])
            met[new] = True
            if len(new):
                own = self.first[new + 1] - self.first[new]
                entry = np.repeat(self.first[new] - np.cumsum(own) + own, own) + np.arange(own.sum())
                entry = entry[asked[self.term[entry]]]
                seen[self.place[entry]] = True
                # Entries stay in order of documents, and every new one has at least one.
                row = np.searchsorted(self.first, entry, side="right") - 1
                cuts = np.flatnonzero(np.diff(row, prepend=-1))
                top = _merged(top, np.add.reduceat(self.impact[entry], cuts), doc_ids[row[cuts]], k)
            for i, (a, b) in enumerate(zip(upto, ends, strict=True)):
                gap = a + seen[a:b].argmin() if a < b else b
                upto[i] = b if seen[gap] else gap


def _merged(top: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores above 0 with their ids, equal ones by ascending id."""
    good = scores > (top[0][-1] - 1 if len(top[0]) == k else 0)
    scores, ids = np.concatenate([top[0], scores[good]]), np.concatenate([top[1], ids[good]])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _ranked_by_task(counted: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int,
                    length: int, k: int) -> DataFrame:
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def rank(block: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(block).combine_chunks()
            n = rows["n"].to_numpy()
            held = rows["terms"].combine_chunks()
            row = np.repeat(np.arange(len(n)), pc.list_value_length(held).to_numpy())
            term, tf = held.flatten().to_numpy(), rows["tfs"].combine_chunks().flatten().to_numpy().astype(np.int64)
            m = 50 + 50 * n * documents // length
            lists = ImpactLists(row, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row])), len(weights))
            ids = rows["doc_id"].fill_null(_NO_ID).to_numpy()
            for q, (_, wanted) in enumerate(queries):
                tops[q] = lists.best(wanted, ids, k, tops[q])

        block, postings = [], 0
        for batch in batches:
            block.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings > BLOCK_POSTINGS:
                rank(block)
                block, postings = [], 0
        if postings:
            rank(block)
        for (item, _), (scores, ids) in zip(queries, tops, strict=True):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()),
                                                  pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])
    return counted.mapInArrow(ranked, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that rank highest for each item's text: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored and null texts have no terms. Scores are BM25-like
    whole numbers; only those above 0 are ranked, equal ones by ascending
    ``doc_id`` (null first). Repeated rows of ``docs`` are ranked one by one, while
    rows of ``items`` with the same id count as one item. Terms are told apart
    by 64-bit hashes.
    """
    blocks = -(-items.count() // QUERY_BLOCK)
    if blocks > 1:
        block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
        parts = [_search(docs, items.where(block == i), k) for i in range(blocks)]
        for part in parts[1:]:
            parts[0] = parts[0].unionByName(part)
        return parts[0]
    return _search(docs, items, k)


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    schema = "item_id long, rank int, doc_id long, score long"
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toArrow().combine_chunks()
    words = split_terms(texts["text"].combine_chunks())
    hashes = words.hashes()
    terms = np.unique(hashes)
    wanted = defaultdict(set)
    for item, a, b in zip(texts["item_id"].to_pylist(), words.rows, words.rows[1:], strict=False):
        wanted[item].update(np.searchsorted(terms, hashes[a:b]).tolist())
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    counted = materialize(_counted_terms(docs, terms), "query-terms")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _document_frequencies(counted, len(terms))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    queries = [(item, np.array(sorted(own), np.int64)) for item, own in wanted.items() if own]
    rows = _ranked_by_task(counted.where("size(terms) > 0"), queries, weights, documents, length, k)
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order))).where(
        F.col("rank") <= k)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each text of the ``benchmark`` table."""
    return ranked_search(spark.read.parquet(data_path(data_dir, "documents")),
                         spark.read.parquet(data_path(data_dir, "benchmark")))
