"""Keyed upserts, lookups, the review queue and physical plans."""

from __future__ import annotations

import pytest

from cardwatch.operators import features, policies
from cardwatch.plans import medallion
from cardwatch.plans.workspace import Workspace


def table(spark, rows):
    return spark.createDataFrame(rows, "TransactionID long, TransactionAmt double")


def test_merge_replaces_inserts_and_is_idempotent(spark):
    current = table(spark, [(1, 10.0), (2, 20.0)])
    updates = table(spark, [(2, 25.0), (3, 30.0)])
    once = features.merge_by_key(current, updates, ["TransactionID"])
    twice = features.merge_by_key(once, updates, ["TransactionID"])
    assert sorted(once.collect()) == [(1, 10.0), (2, 25.0), (3, 30.0)]
    assert sorted(twice.collect()) == sorted(once.collect())


def test_keys_are_checked(spark):
    with pytest.raises(features.KeyViolation):
        features.check_keys(table(spark, [(1, 1.0), (1, 2.0)]), ["TransactionID"])
    with pytest.raises(features.KeyViolation):
        features.check_keys(table(spark, [(None, 1.0)]), ["TransactionID"])
    features.check_keys(table(spark, [(1, 1.0), (2, 1.0)]), ["TransactionID"])


def test_upsert_job_has_unique_keys(spark, small_dir):
    out = medallion.upsert_corrections(spark, small_dir)
    assert out.count() == out.select("TransactionID").distinct().count()


def test_lookup_returns_one_row_per_known_id(spark):
    feats = spark.createDataFrame([(1, 5), (2, 6)], "TransactionID long, card1 long")
    req = spark.createDataFrame([(1,), (1,), (9,), (None,)], "TransactionID long")
    assert sorted(features.lookup_rows(req, feats).collect()) == [(1, 5)]


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    silver = Workspace.of(spark, small_dir).silver()
    plan = policies.small_txn_velocity(silver)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(TransactionAmt,5.0)" in plan and "GreaterThan(TransactionAmt,0.0)" in plan
    assert ("ReadSchema: struct<TransactionID:bigint,TransactionDT:bigint,"
            "TransactionAmt:double,card1:bigint>") in plan


def test_decisions_reduce_to_latest_recognised_label(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    # Made-up analyst audit log for the test.
    rows = [(1, 10, "a", "Pending", t, None),
            (2, 10, "a", "  APPROVE as Fraud ", t + dt.timedelta(hours=1), None),
            (2, 10, "a", "  APPROVE as Fraud ", t + dt.timedelta(hours=1), None),
            (3, 11, "b", "Dismiss as false positive", t, None),
            (4, 11, "b", "approve as fraud", t, None),
            (5, 12, "c", "approve as fraud", t, None),
            (6, 12, "c", "pending", t + dt.timedelta(days=1), None),
            (7, 13, "d", None, t, None),
            (8, 13, "d", "escalated", t, None)]
    log = spark.createDataFrame(rows, "decision_id long, TransactionID long, analyst_id string, "
                                      "decision string, decided_at timestamp, comment string")
    out = {r.TransactionID: (r.label, r.decision_id)
           for r in features.decisions_to_labels(log).collect()}
    assert out == {10: (1, 2), 11: (1, 4)}
