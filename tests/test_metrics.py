"""Ranking metrics and latency percentiles on small hand-checked inputs."""

from __future__ import annotations

import random

from cardwatch.operators import metrics


def test_average_precision_is_step_wise(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, isFraud int")
    r = metrics.average_precision(df).first()
    assert abs(r.average_precision - 0.8333333333) < 1e-9 and r.n_pos == 2


def test_auc_counts_ties_half_and_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 0), (2.0, 1), (0.5, 0)], "score double, isFraud int")
    r = metrics.roc_auc(df).first()
    # pairs: (1.0 vs 1.0)=0.5, (1.0 vs 0.5)=1, (2.0 vs 1.0)=1, (2.0 vs 0.5)=1 -> 3.5 / 4
    assert abs(r.auc - 0.875) < 1e-12 and (r.n_pos, r.n_neg) == (2, 2)
    one = spark.createDataFrame([(1.0, 1)], "score double, isFraud int")
    assert metrics.roc_auc(one).first().auc is None


def test_latency_summary_positions(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)] + [(None,)], "latency_ms double")
    r = metrics.latency_summary(df).first()
    assert (r.n, r.p50_ms, r.p99_ms, r.mean_ms) == (100, 51.0, 99.0, 50.5)
    one = spark.createDataFrame([(7.0,)], "latency_ms double")
    r = metrics.latency_summary(one).first()
    assert (r.p50_ms, r.p99_ms) == (7.0, 7.0)


def test_approx_percentiles_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    rows = [("big", rng.expovariate(0.01)) for _ in range(30000)]
    rows += [("small", float(i)) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "endpoint_version string, latency_ms double")
    got = {r.endpoint_version: r for r in
           metrics.approx_latency_percentiles(df).collect()}
    big = sorted(v for k, v in rows if k == "big")
    n = len(big)
    for value, target in ((got["big"].p50_ms, n // 2), (got["big"].p99_ms, int(0.99 * n) - 1)):
        assert value in big
        assert abs(big.index(value) - target) <= 0.01 * n
    assert (got["small"].p50_ms, got["small"].p99_ms) == (3.0, 4.0)


def test_latency_summary_per_group(spark):
    rows = [("a", float(i)) for i in range(1, 101)] + [("b", float(i)) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "endpoint_version string, latency_ms double")
    got = {r.endpoint_version: (r.n, r.p50_ms, r.p99_ms)
           for r in metrics.latency_summary(df, by=["endpoint_version"]).collect()}
    assert got == {"a": (100, 51.0, 99.0), "b": (5, 3.0, 4.0)}
