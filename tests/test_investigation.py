"""Case investigation over a table of ids and evaluation of logged summaries."""

from __future__ import annotations

from pyspark.sql import functions as F
from cardwatch.plans import features, retrieval


def test_every_id_once_with_verdict_in_summary(spark, small_dir):
    out = retrieval.investigate_cases(spark, small_dir).collect()
    ids = [r.transaction_id for r in out]
    assert len(ids) == len(set(ids))
    for r in out:
        if r.found:
            assert r.verdict in ("escalate", "flag", "likely false positive")
            assert r.verdict in r.summary and len(r.summary.split()) < 150
            assert len(r.doc_names) == len(set(r.doc_names)) == 3
        else:
            assert r.summary == f"No transaction found with ID {r.transaction_id}"


def test_review_queue_investigation_keeps_queue(spark, small_dir):
    queue = features.review_queue(spark, small_dir)
    out = retrieval.investigate_review_queue(spark, small_dir)
    assert sorted(r.TransactionID for r in queue.collect()) == \
        sorted(r.transaction_id for r in out.collect())
    assert out.where(~F.col("found")).count() == 0


def test_agreement_rate(spark, small_dir):
    ev = retrieval.evaluate_agent(spark, small_dir).collect()
    agg = retrieval.verdict_agreement(spark, small_dir).first()
    assert agg.total == len(ev)
    assert agg.matches == sum(1 for r in ev if r.verdict_match)
