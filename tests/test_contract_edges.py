"""Rows made up for cases that ordinary feeds seldom hold."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import behavior, features, metrics, quality
from cardwatch.sources import messages, tables


def test_only_one_whole_object_is_a_message(spark):
    values = {'{"TransactionID": 1}': False, '{"TransactionID": 5}\n': False, ' {"TransactionID": 5} ': False,
              '{"TransactionID": 1}{"TransactionID": 2}': True, '{"TransactionID": 1} junk}': True,
              '{"TransactionID": 1}] }': True, '{"TransactionID": 1}} ]': True,
              '{"TransactionID": 1},{"TransactionID": 2}': True, '{"TransactionID": 1},"b":2': True, '[1]': True}
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    got = {r.offset: r.is_corrupt for r in messages.decode_json(df).collect()}
    assert got == dict(enumerate(values.values()))


def test_rolling_statistics_are_exact(spark):
    amounts = [1234.56, 1234.56, 1.00004, 1.00004, 7.5]
    rows = [(i, c, i, a) for c, own in enumerate((amounts[:2] + [1.0], amounts[2:4] + [1.0], amounts))
            for i, a in enumerate(own, start=10 * c)]
    df = spark.createDataFrame(rows, "TransactionID long, card1 long, TransactionDT long, TransactionAmt double")
    got = {r.TransactionID: r for r in behavior.rolling_card_behavior(df).collect()}
    assert (got[2].prior_avg_amt, got[2].prior_stddev_amt) == (1234.56, 0.0)
    assert (got[12].prior_avg_amt, got[12].prior_stddev_amt) == (1.00004, 0.0)
    assert got[24].prior_stddev_amt == pytest.approx(statistics.stdev(amounts[:4]), rel=1e-9)


def test_decisions_lose_all_white_space(spark):
    df = spark.createDataFrame([(1, 7, "\tApprove as fraud\n", "2024-01-01")],
                               "decision_id long, TransactionID long, decision string, at string")
    df = df.withColumn("decided_at", F.col("at").cast("timestamp"))
    assert [r.label for r in features.decisions_to_labels(df).collect()] == [1]


def test_csv_keeps_empty_texts_apart_from_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b"\nc')], "id long, text string")
    tables.write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, tables.read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == sorted(
        map(tuple, df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("n", [1, 2, 3, 10, 999, 1000, 1001, 30000])
def test_latency_sketch_at_every_group_size(spark, n):
    df = spark.range(1, n + 1).select(F.lit("v").alias("endpoint_version"), F.col("id").cast("double").alias("latency_ms"))
    r = metrics.approx_latency_percentiles(df).first()
    assert abs(r.p50_ms - 1 - n // 2) <= 0.01 * n
    assert abs(r.p99_ms - 1 - max(int(0.99 * n) - 1, 0)) <= 0.01 * n


@pytest.mark.parametrize(("values", "median"), [([5], 5), ([1, 4], 2), ([9, 1, 1], 1), ([3, 3, 8, 9], 5)])
def test_median_of_a_distributed_column(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "t long")
    assert metrics.median_floor(df, "t").first()[0] == median


def test_first_arrival_takes_nulls_first(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, None, "a"), (2, 1, "c")], "k long, at long, v string")
    assert sorted(r.v for r in quality.first_by_order(df, ["k"], ["at", "v"]).collect()) == ["a", "c"]
