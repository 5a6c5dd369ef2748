"""Exact duplicates, with frequent texts split off before the shuffle.

Texts are compared by the SHA-256 of their bytes after lower-casing A-Z. One
text may hold a large share of all rows, so Misra-Gries counters first find
the digests that could. Their true counts and the rows that stay are
broadcast, and rows of these digests are decided where they are read. All
other digests are too rare to crowd a partition and are grouped by a shuffle.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.words import text_blocks
from cardwatch.session import data_path, materialize

# Counters for each shuffle partition: a digest that they miss fills at most
# half of an average partition.
COUNTERS_PER_PARTITION = 4


def text_digest(text: bytes | None) -> bytes:
    """SHA-256 of a UTF-8 text with A-Z lower-cased; a null text is an empty one."""
    return hashlib.sha256((text or b"").lower()).digest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        digests = [text_digest(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(digests, pa.binary())],
                                         [*(n for n in batch.schema.names if n != "text"), "digest"])


def trimmed(counts: Counter, counters: int) -> Counter:
    """At most ``counters`` of the counts: all are lowered by the largest that must go."""
    if len(counts) <= counters:
        return counts
    excess = sorted(counts.values(), reverse=True)[counters]
    return Counter({key: n - excess for key, n in counts.items() if n > excess})


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Every ``digest`` that holds over ``2 / (counters + 1)`` of the rows, and few others.

    Each task keeps a Misra-Gries summary, which undercounts by at most
    ``1 / (counters + 1)`` of its rows, and so does the sum of all summaries.
    At most ``counters + 1`` digests are returned.
    """
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        rows = 0
        for batch in batches:
            counts.update(batch.column("digest").to_pylist())
            rows += batch.num_rows
            counts = trimmed(counts, counters)
        # The row without a digest carries the number of rows read.
        yield pa.RecordBatch.from_arrays([pa.array([None, *counts], pa.binary()),
                                          pa.array([rows, *counts.values()], pa.int64())], ["digest", "n"])

    summed = materialize(digests.select("digest").mapInArrow(summary, "digest binary, n long")
                                .groupBy("digest").agg(F.sum("n").alias("n")), "digest-summaries")
    rows = summed.where("digest is null").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    return summed.where((F.col("digest").isNotNull()) & (F.col("n") > 1)
                        & (F.col("n") >= F.lit(rows / (counters + 1)))).select("digest")


def _decided(digests: DataFrame, counters: int | None) -> DataFrame:
    """Rows of ``row, doc_id, digest`` with ``keep_id, group_size`` and ``kept``."""
    partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = frequent_digests(digests, counters or COUNTERS_PER_PARTITION * partitions)
    best, size = F.max(F.struct("doc_id", "row")), F.count(F.lit(1))
    winners = materialize(digests.join(F.broadcast(frequent), "digest").groupBy("digest")
                                 .agg(best.alias("best"), size.alias("group_size")), "frequent-digests")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    rest = marked.where("best is null").drop("best", "group_size").select(
        "*", best.over(same).alias("best"), size.over(same).alias("group_size"))
    return marked.where("best is not null").unionByName(rest).select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "digest")


def exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of
    ``docs``, whose other columns are ignored. Texts are equal if they are so
    after lower-casing A-Z; a null text equals an empty one. Of rows with equal
    ids one stays, and one without an id stays only if none of its group has one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    digests = materialize(rows.mapInArrow(_digests, "doc_id long, digest binary")
                              .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    return _decided(digests, counters).select("doc_id", "keep_id", "group_size", "kept",
                                               F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`exact_duplicates`."""
    whole = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                        "numbered-documents")
    digests = whole.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"),
                           F.col("doc.text").cast("string").alias("text")).mapInArrow(
        _digests, "row long, doc_id long, digest binary")
    dropped = _decided(materialize(digests, "text-digests"), counters).where("not kept").select("row")
    return whole.join(dropped, "row", "left_anti").select("doc.*")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all ``documents``."""
    return exact_duplicates(spark.read.parquet(data_path(data_dir, "documents")))
