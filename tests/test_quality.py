"""Deduplication, drop rules and rule counts on hand-built rows."""

from __future__ import annotations

import datetime as dt

from cardwatch.operators import quality
from cardwatch.schemas import LANDING_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def landing(spark, rows):
    full = []
    for tid, amt, card, minutes in rows:
        full.append((tid, 100, amt, "W", card, "visa", "debit", 1, 2, None, "x.example", None,
                     "fuel", 0, T0 + dt.timedelta(minutes=minutes)))
    return spark.createDataFrame(full, LANDING_SCHEMA)


def test_first_arrival_kept_and_bad_first_not_replaced(spark):
    df = landing(spark, [(1, 10.0, 5, 0), (1, 10.0, 5, 0), (1, 99.0, 5, 30),
                         (2, -1.0, 6, 0), (2, 12.0, 6, 10),
                         (3, float("nan"), 7, 0), (4, 3.0, None, 0), (5, 0.0, 8, 0)])
    dedup = {r.TransactionID: r.TransactionAmt for r in quality.dedup_transactions(df).collect()}
    assert dedup[1] == 10.0 and dedup[2] == -1.0 and len(dedup) == 5
    silver = [r.TransactionID for r in quality.clean_transactions(df).collect()]
    assert silver == [1]


def test_expectation_report_counts_every_row(spark):
    df = landing(spark, [(1, 10.0, 5, 0), (2, float("nan"), 6, 0), (3, None, None, 0)])
    rep = {r.rule: (r.action, r.passed, r.failed)
           for r in quality.expectation_report(quality.dedup_transactions(df)).collect()}
    assert rep == {"valid_amount": ("drop", 1, 2), "valid_card": ("drop", 2, 1),
                   "has_email_domain": ("warn", 3, 0)}


def test_anchor_puts_newest_offset_on_anchor(spark):
    df = spark.createDataFrame([(1, 100), (2, 400), (3, 400)], "TransactionID long, TransactionDT long")
    anchor = dt.datetime(2024, 7, 1, 12, 0, 0)
    out = {r.TransactionID: r.event_time for r in quality.anchor_event_time(df, anchor).collect()}
    assert out[2] == anchor and out[3] == anchor
    assert out[1] == anchor - dt.timedelta(seconds=300)


def test_order_chronologically_numbers_rows_in_order(spark):
    rows = [(i % 7, 1000 - (i * 37) % 500, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "TransactionID long, TransactionDT long, TransactionAmt double")
    out = quality.order_chronologically(df.repartition(5), partitions=4).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, 201))
    keys = [(r.TransactionDT, r.TransactionID) for r in out]
    assert keys == sorted(keys)


def test_replay_export_files_follow_seq(spark, small_dir):
    import glob
    import os

    import pyarrow.parquet as pq

    from cardwatch.plans import medallion
    out = medallion.order_chronologically(spark, small_dir)
    folder = out.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0]
    seqs = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
        seqs.extend(pq.read_table(path, columns=["seq"]).column("seq").to_pylist())
    assert seqs == list(range(1, len(seqs) + 1))
    assert len(seqs) == spark.read.parquet(os.path.join(small_dir, "txn_landing.parquet")).count()


def test_dedup_does_not_depend_on_partitioning(spark, small_dir):
    import os

    from cardwatch.schemas import LANDING_SCHEMA
    landing = spark.read.schema(LANDING_SCHEMA).parquet(os.path.join(small_dir, "txn_landing.parquet"))
    a = quality.dedup_transactions(landing.repartition(1))
    b = quality.dedup_transactions(landing.repartition(13, "card1"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
