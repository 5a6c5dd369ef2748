"""Jobs around the fraud model, with fewer trees than in production."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardwatch.operators import features, metrics
from cardwatch.plans import model as model_jobs
from cardwatch.plans import retrieval
from cardwatch.plans.workspace import Workspace
from tests.conftest import rows_of


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    full = dict(model_jobs.MODEL_PARAMS)
    model_jobs.MODEL_PARAMS.update(trees=12, depth=4, rate=0.2)
    Workspace.forget()
    yield
    model_jobs.MODEL_PARAMS.update(full)
    Workspace.forget()


def pooled(rows):
    """Fraud rate per score after pooling adjacent violators one by one."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        labels = [y for s, y in rows if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            hits, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + hits, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: hits / n for hits, n, scores in blocks for s in scores}


def test_calibrated_job_keeps_the_mean(spark, medium_dir):
    rows = model_jobs.calibrate_scores(spark, medium_dir)
    means = rows.agg(F.avg("calibrated"), F.avg("isFraud"), F.min("calibrated"), F.max("calibrated")).first()
    assert means[0] == pytest.approx(means[1], rel=1e-6) and 0 <= means[2] <= means[3] <= 1


def test_retraining_keeps_both_versions_and_one_hold_out(spark, medium_dir):
    rows = model_jobs.retrain_on_decisions(spark, medium_dir)
    current = model_jobs.trained_model(spark, medium_dir)
    assert rows_of(rows.select("TransactionID", F.col("current_probability"))) == rows_of(
        current.test_scores.select("TransactionID", "probability"))
    versions = os.path.dirname(current.path)
    for version in (1, 2):
        PipelineModel.load(f"{versions}/version={version}")
    assert {r.version: r.roc_auc >= 0.55 for r in spark.read.parquet(f"{versions}/comparison").collect()} == {1: True, 2: True}
    # The decisions replace labels on both sides of the split.
    decided = {r.TransactionID: r.label for r in features.decisions_to_labels(
        Workspace.of(spark, medium_dir).table("analyst_decisions")).collect()}
    assert all(r.label == decided[r.TransactionID] for r in rows.collect() if r.TransactionID in decided)
    assert metrics.roc_auc(rows.select(F.col("retrained_probability").alias("score"), F.col("label").alias("isFraud"))).first().auc >= 0.55


def test_flags_are_above_the_threshold_once_per_id(spark, medium_dir):
    time = dt.datetime(2024, 1, 1)
    scored = spark.createDataFrame([(1, 0.5, time), (2, 0.6, time), (2, 0.6, time - dt.timedelta(days=1)), (3, None, time)],
                                   "TransactionID long, probability double, requested_at timestamp")
    assert features.flagged_transactions(scored, 0.5).collect() == [(2, 0.6, time - dt.timedelta(days=1))]
    flags = model_jobs.risk_flags(spark, medium_dir)
    assert 0 < flags.count() == flags.select("TransactionID").distinct().count()
    investigated = retrieval.investigate_risk_flags(spark, medium_dir)
    done = Workspace.of(spark, medium_dir).table("agent_summaries").select(F.col("transaction_id").alias("TransactionID"))
    assert investigated.count() == flags.join(done, "TransactionID", "left_anti").count()


def test_backtest_learns_from_the_past_only(spark, medium_dir):
    rows = model_jobs.backtest_fraud_model(spark, medium_dir)
    silver = Workspace.of(spark, medium_dir).silver()
    start = silver.agg(F.max("TransactionDT")).first()[0] - 30 * 86_400
    assert rows.count() == silver.where(F.col("TransactionDT") >= start).count()
    assert rows.where("probability is null or probability < 0 or probability > 1 or component_size is null").isEmpty()
    past = silver.where(F.col("TransactionDT") < start).select("card1").distinct()
    new_cards = silver.join(past, "card1", "left_anti").select("TransactionID")
    assert rows.join(new_cards, "TransactionID").where("avg_amt is not null or component_size <> 1").isEmpty()
    assert metrics.roc_auc(rows.select(F.col("probability").alias("score"), "isFraud")).first().auc >= 0.55


def test_explained_flags_add_up_to_their_scores(spark, small_dir):
    rows = model_jobs.explain_risk_flags(spark, small_dir).collect()
    assert rows and len(rows) == model_jobs.risk_flags(spark, small_dir).count() and len({r.base for r in rows}) == 1
    for r in rows:
        total = r.base + r.by_card1 + r.by_TransactionAmt + r.by_avg_amt + r.by_stddev_amt + r.by_component_size
        assert total == pytest.approx(math.log(r.probability / (1 - r.probability)), abs=1e-9)
