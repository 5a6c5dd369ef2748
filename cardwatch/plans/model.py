"""Training and scoring jobs for the boosted-tree fraud model."""

from __future__ import annotations

import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import behavior, explain, graph, metrics
from cardwatch.operators import features as feat
from cardwatch.operators import model as mdl
from cardwatch.plans.workspace import ENRICHMENT_ROUNDS, Workspace
from cardwatch.schemas import MODEL_INPUTS
from cardwatch.session import materialize, scratch_path

# Scores above this probability are sent to investigation.
RISK_THRESHOLD = 0.5
# Boosting parameters of the production model.
MODEL_PARAMS = {"trees": 300, "depth": 6, "rate": 0.05, "seed": 42}


def _split(ws: Workspace) -> DataFrame:
    return ws.memo("split", lambda: mdl.stratified_split(ws.labels()))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 80/20 split of the label table, per fraud class."""
    return _split(Workspace.of(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights balancing the training split."""
    return mdl.balanced_weights(_split(Workspace.of(spark, data_dir)))


class TrainedModel:
    def __init__(self, model: PipelineModel, path: str, test_scores: DataFrame, report: dict):
        self.model, self.path, self.test_scores, self.report = model, path, test_scores, report


def _train(ws: Workspace, labels: DataFrame, path: str) -> TrainedModel:
    """Fit on the training rows under ``labels``, score the test rows, and save the model with its description."""
    spark = ws.spark
    split = _split(ws).select("TransactionID", "split").join(labels, "TransactionID")
    tagged = feat.training_set(labels, ws.features()).join(split.select("TransactionID", "split"), "TransactionID")
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    model = mdl.train_model(train, mdl.balanced_weights(split), **MODEL_PARAMS)
    scored = mdl.predict_proba(model, test).select("TransactionID", "isFraud", "probability")
    scored = materialize(scored, "fraud_model_test_scores")
    report = mdl.save_model(model, path, {"params": MODEL_PARAMS, **_quality(scored, "isFraud", "probability")})
    spark.createDataFrame([(json.dumps(report),)], "description string") \
         .write.mode("overwrite").text(os.path.join(path, "description"))
    return TrainedModel(model, path, scored, report)


def _quality(scored: DataFrame, label: str, probability: str) -> dict:
    pairs = scored.select(F.col(probability).alias("score"), F.col(label).alias("isFraud"))
    return {"test_roc_auc": metrics.roc_auc(pairs).first()["auc"],
            "test_average_precision": metrics.average_precision(pairs).first()["average_precision"]}


def trained_model(spark: SparkSession, data_dir: str) -> TrainedModel:
    ws = Workspace.of(spark, data_dir)
    return ws.remember("fraud_model", lambda: _train(
        ws, ws.labels(), os.path.join(scratch_path(spark, "fraud_model"), "version=1")))


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate on the hold-out and save; returns the test-split probabilities."""
    return trained_model(spark, data_dir).test_scores


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split probabilities with the fraud rate that each stands for; the mapping is saved with the model."""
    trained = trained_model(spark, data_dir)
    mapping = mdl.fit_calibration(trained.test_scores)
    mapping.write().overwrite().save(os.path.join(trained.path, "calibration"))
    return mapping.transform(trained.test_scores).select("TransactionID", "isFraud", "probability", "calibrated")


def retrain_on_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the analysts' decisions as labels and compare with the current model.

    Both models have the same test rows. The new model is saved as the version
    after the current one, and the test metrics of both, against the new
    labels, are written beside them.
    """
    ws = Workspace.of(spark, data_dir)
    current = trained_model(spark, data_dir)
    decided = feat.decisions_to_labels(ws.table("analyst_decisions")).select("TransactionID", "label")
    labels = ws.memo("decided_labels", lambda: ws.labels().join(decided, "TransactionID", "left").select(
        "TransactionID", F.coalesce("label", "isFraud").cast("int").alias("isFraud")))
    versions = os.path.dirname(current.path)
    retrained = ws.remember("retrained_model", lambda: _train(ws, labels, os.path.join(versions, "version=2")))
    compared = materialize(retrained.test_scores.select(
        "TransactionID", F.col("isFraud").alias("label"), F.col("probability").alias("retrained_probability")).join(
        current.test_scores.select("TransactionID", F.col("probability").alias("current_probability")), "TransactionID"),
        "model_comparison")
    rows = [(version, *_quality(compared, "label", f"{name}_probability").values())
            for version, name in ((1, "current"), (2, "retrained"))]
    spark.createDataFrame(rows, "version int, roc_auc double, average_precision double").write.mode("overwrite").parquet(
        os.path.join(versions, "comparison"))
    return compared.select("TransactionID", "label", "current_probability", "retrained_probability")


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions scored above ``RISK_THRESHOLD``, in the table that :func:`retrieval.investigate_risk_flags` reads."""
    ws = Workspace.of(spark, data_dir)
    return ws.memo("risk_flags", lambda: feat.flagged_transactions(
        score_requests_by_key(spark, data_dir).join(
            ws.table("score_requests").select("request_id", "requested_at"), "request_id"), RISK_THRESHOLD))


def explain_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each model input raised or lowered the score of every flagged transaction, against the training rows."""
    ws = Workspace.of(spark, data_dir)
    trained = ws.memo("training_rows", lambda: feat.training_set(
        _split(ws).where("split = 'train'").select("TransactionID", "isFraud"), ws.features()))
    flagged = risk_flags(spark, data_dir).select("TransactionID", "probability").join(
        ws.features().select("TransactionID", *MODEL_INPUTS), "TransactionID")
    return explain.explain_scores(flagged, trained, PipelineModel.load(trained_model(spark, data_dir).path)).drop(*MODEL_INPUTS)


def score_requests_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged request by looking its id up in the feature table."""
    ws = Workspace.of(spark, data_dir)
    trained = trained_model(spark, data_dir)
    model = PipelineModel.load(trained.path)
    requests = ws.table("score_requests").select("request_id", "TransactionID")
    return mdl.score_by_key(requests, ws.features(), model) \
              .select("request_id", "TransactionID", "probability")


def model_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC AUC and average precision of the trained model, with test-set size."""
    scores = trained_model(spark, data_dir).test_scores
    score_col = scores.select(F.col("probability").alias("score"), "isFraud")
    auc = metrics.roc_auc(score_col)
    ap = metrics.average_precision(score_col).select("average_precision")
    return auc.crossJoin(ap).select(
        F.col("auc").alias("roc_auc"), "average_precision",
        (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "n_pos")


def backtest_fraud_model(spark: SparkSession, data_dir: str, test_seconds: int = 30 * 86_400) -> DataFrame:
    """The model as it would have run live: statistics, graph and model from the past, scores for the last 30 days.

    The metrics on the test rows are written beside the saved model.
    """
    ws = Workspace.of(spark, data_dir)

    def build() -> DataFrame:
        silver = ws.silver()
        last = silver.agg(F.max("TransactionDT")).first()[0] or 0
        past = silver.where(F.col("TransactionDT") < last - test_seconds)
        card_graph = graph.card_graph_features(materialize(graph.propagate_rounds(
            graph.card_entity_edges(past), ENRICHMENT_ROUNDS), "past_labels"), label="label")
        rows = materialize(feat.assemble_features(behavior.enrich_transactions(
            silver, behavior.card_behavior(past)), card_graph).join(
            silver.select("TransactionID", "isFraud", (F.col("TransactionDT") < last - test_seconds).alias("past")),
            "TransactionID"), "backtest_rows")
        train = rows.where("past").drop("past")
        weights = mdl.balanced_weights(train.withColumn("split", F.lit("train")))
        model = mdl.train_model(train, weights, **MODEL_PARAMS)
        scored = materialize(mdl.predict_proba(model, rows.where("not past")), "backtest_scores")
        path = scratch_path(spark, "backtest_model")
        report = mdl.save_model(model, path, {"params": MODEL_PARAMS, **_quality(scored, "isFraud", "probability")})
        spark.createDataFrame([(json.dumps(report),)], "description string").write.text(os.path.join(path, "description"))
        return scored
    return ws.memo("backtest", build).select(
        "TransactionID", "isFraud", "avg_amt", "stddev_amt", "component_size", "probability")
