"""Quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: nobody labels bad texts. The share of good
texts among the unlabelled ones (the class prior) is estimated first; then a
logistic model minimises the non-negative unbiased risk of Kiryo et al.
(2017), in which the unlabelled texts less the prior's share of positives
stand for the bad ones. The model sees how far each statistic of a text lies
outside the usual range of trusted texts, so ordinary texts all score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text_statistics import NAMES, text_statistics
from cardwatch.llm.words import text_blocks
from cardwatch.session import data_path

# Texts of each kind that the model is fitted on, at most.
SAMPLE_ROWS = 15_000


@dataclass
class QualityModel:
    """The usual range of each statistic, a weight for either side of it, and a constant."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        return 1 / (1 + np.exp(-(_outside(statistics, self.low, self.high) @ self.weights + self.constant)))


def _outside(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far ``x`` lies under and over the range, in widths of the range, at most 3."""
    width = np.maximum(high - low, 0.02)
    return np.clip(np.concatenate([(low - x) / width, (x - high) / width], axis=1), 0, 3)


def _descend(x: np.ndarray, gradient_of, rounds: int) -> tuple[np.ndarray, float]:
    """Adam on a linear model; ``gradient_of(scores)`` gives the risk's slope at each row."""
    w, m, v = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for t in range(1, rounds + 1):
        slope = gradient_of(x @ w[:-1] + w[-1])
        g = np.append(x.T @ slope, slope.sum()) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(positive: np.ndarray, unlabelled: np.ndarray, rounds: int = 300) -> QualityModel:
    """Fit on the statistics of trusted good and of unlabelled texts.

    The prior is the least ratio, over score thresholds of a first model that
    tells the two sets apart, of the unlabelled to the positive texts above
    the threshold: where only good texts are left, that ratio is the prior.
    """
    both = np.concatenate([positive, unlabelled])
    low, high = np.quantile(positive, [0.01, 0.99], axis=0)
    x, n = _outside(both, low, high), len(positive)
    p, u = slice(0, n), slice(n, None)
    side = np.r_[np.full(n, 1 / n), np.full(len(unlabelled), 1 / len(unlabelled))]

    def apart(score: np.ndarray) -> np.ndarray:
        s = 1 / (1 + np.exp(-score))
        return side * np.where(np.arange(len(s)) < n, s - 1, s)

    w, c = _descend(x, apart, rounds)
    score = x @ w + c
    cuts = np.quantile(score[p], np.linspace(0.02, 0.5, 25))
    prior = min(float(np.mean(score[u] >= t)) / float(np.mean(score[p] >= t)) for t in cuts)
    prior = min(max(prior, 0.05), 0.98)

    def non_negative(score: np.ndarray) -> np.ndarray:
        s = 1 / (1 + np.exp(-score))
        bad = np.mean(np.logaddexp(0, score[u])) - prior * np.mean(np.logaddexp(0, score[p]))
        as_bad = np.r_[-prior * s[p] / n, s[u] / len(unlabelled)]
        slope = as_bad if bad > 0 else -as_bad
        slope[p] += prior * (s[p] - 1) / n * (bad > 0)
        return slope

    return QualityModel(low, high, *_descend(x, non_negative, rounds))


def _statistics_rows(docs: DataFrame) -> np.ndarray:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            x = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64()))], ["x"])
    found = docs.select("text").mapInArrow(rows, "x array<double>").toArrow()
    return np.array(found["x"].to_pylist(), float)


def learn_quality(docs: DataFrame, trusted: Column, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the classifier on at most ``sample_rows`` texts where ``trusted`` holds and as many of all others.

    The rows are those with the least hash of ``doc_id``, so every run takes
    the same. If either kind is missing, there is nothing to learn and every text scores 0.5.
    """
    order = F.xxhash64(F.lit("quality"), "doc_id")
    good = F.coalesce(trusted, F.lit(False))
    chosen = [docs.where(c).select("doc_id", order.alias("h")).orderBy("h", "doc_id").limit(sample_rows)
              for c in (good, ~good)]
    samples = [_statistics_rows(docs.join(F.broadcast(c.select("doc_id")), "doc_id", "left_semi")) for c in chosen]
    if not all(len(s) for s in samples):
        return QualityModel(np.zeros(len(NAMES)), np.zeros(len(NAMES)), np.zeros(2 * len(NAMES)), 0.0)
    return fit(*samples)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row; a null text is an empty one."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            score = model.score(text_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, score double")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out, by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(data_path(data_dir, "documents")).select("doc_id", "text")
    labels = (spark.read.parquet(data_path(data_dir, "labels")).where(~held_out).groupBy("doc_id")
                   .agg(F.max("quality").alias("quality")))
    model = learn_quality(docs.where(~held_out).join(labels, "doc_id", "left"), F.col("quality") == 1)
    return quality_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
