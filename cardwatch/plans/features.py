"""Feature-table, lookup, queue and label jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as feat
from cardwatch.operators import investigation, metrics
from cardwatch.plans.workspace import Workspace
from cardwatch.schemas import MODEL_INPUTS
from cardwatch.session import scratch_path
from cardwatch.sources.snapshots import SnapshotTable
from cardwatch.sources.tables import write_csv


def requested_ids(ws: Workspace) -> DataFrame:
    """Distinct non-null transaction ids of the hand-labelled cases."""
    return (ws.table("eval_cases").select(F.col("transaction_id").alias("TransactionID"))
              .where(F.col("TransactionID").isNotNull()).distinct())


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the keyed feature table, merge the same input again, write labels apart.

    The second run exercises the merge path (replace matches, insert new
    keys, delete nothing) and must leave the table unchanged. Each version
    is written to a new location.
    """
    ws = Workspace.of(spark, data_dir)
    updates = ws.features()
    feat.check_keys(updates, ["TransactionID"])
    first_path = scratch_path(spark, "txn_features")
    feat.merge_by_key(None, updates, ["TransactionID"]).write.parquet(first_path)
    second_path = scratch_path(spark, "txn_features")
    merged = feat.merge_by_key(spark.read.parquet(first_path), updates, ["TransactionID"])
    merged.write.parquet(second_path)
    labels_path = scratch_path(spark, "txn_labels")
    ws.labels().write.mode("overwrite").parquet(labels_path)
    return spark.read.parquet(second_path).select(*feat.FEATURE_COLUMNS)


def refresh_feature_store(spark: SparkSession, data_dir: str, store: str | None = None,
                          cutoff: dt.datetime | None = None) -> DataFrame:
    """Keep the feature table between runs, and report what this run changed.

    ``store`` is the folder that holds the table and its labels; without it a new
    one is taken. A new store first gets the features of all transactions that
    landed before ``cutoff`` (14 days before the latest by default), as an
    earlier run would have left them. Then the features of all transactions are
    merged into it by TransactionID. Returns the inserted and updated rows.
    """
    ws = Workspace.of(spark, data_dir)
    root = (store or scratch_path(spark, "feature_store")).rstrip("/")
    table, labels = SnapshotTable(spark, f"{root}/features"), SnapshotTable(spark, f"{root}/labels")
    runs = [ws]
    if table.versions() is None:
        # Epoch seconds pass the driver's time zone by.
        latest = ws.table("txn_landing").agg(F.unix_micros(F.max("landed_at"))).first()[0]
        if cutoff is None and latest is not None:
            cutoff = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=latest, days=-14)
        if cutoff is not None:
            runs.insert(0, ws.as_of(cutoff))
    for run in runs:
        changes = table.merge(run.features(), ["TransactionID"])
        labels.overwrite(run.labels())
    return changes.select("TransactionID", "change", *feat.FEATURE_COLUMNS[1:])


def queue_linked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The other cards that share an address or device with the card of each queued transaction."""
    ws = Workspace.of(spark, data_dir)
    return feat.linked_cards(feat.review_queue(ws.features()), ws.silver(), ws.table("txn_identity"))


def agent_vs_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action of every logged agent run beside the analysts' decision; the agreement per model is exported."""
    ws = Workspace.of(spark, data_dir)
    compared = investigation.agent_vs_analyst(ws.table("agent_summaries"),
                                              feat.decisions_to_labels(ws.table("analyst_decisions")))
    write_csv(investigation.agreement_by_model(compared), scratch_path(spark, "agent_agreement_by_model"))
    return compared


def lookup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the requested ids; unknown ids give nothing."""
    ws = Workspace.of(spark, data_dir)
    return feat.lookup_rows(requested_ids(ws), ws.features()).select(*feat.FEATURE_COLUMNS)


def related_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component id and size of each looked-up transaction's card."""
    ws = Workspace.of(spark, data_dir)
    found = feat.lookup_rows(requested_ids(ws), ws.features())
    return feat.related_accounts(found.select("TransactionID", "card1"),
                                 ws.enrichment_card_graph())


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most extreme amount-to-average transactions."""
    return feat.review_queue(Workspace.of(spark, data_dir).features())


def new_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged transactions without any logged agent summary."""
    ws = Workspace.of(spark, data_dir)
    return feat.new_flags(ws.features(), ws.table("agent_summaries"))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row with its five model inputs."""
    ws = Workspace.of(spark, data_dir)
    return feat.training_set(ws.labels(), ws.features())


def decisions_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recognised analyst decision per transaction as a label."""
    return feat.decisions_to_labels(Workspace.of(spark, data_dir).table("analyst_decisions"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the amount against the fraud label over silver rows."""
    silver = Workspace.of(spark, data_dir).silver()
    return metrics.roc_auc(silver.select(F.col("TransactionAmt").alias("score"), "isFraud"))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the amount against the fraud label over silver rows."""
    silver = Workspace.of(spark, data_dir).silver()
    return metrics.average_precision(silver.select(F.col("TransactionAmt").alias("score"),
                                                   "isFraud"))


def serving_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request count, mean, median and p99 latency of the scoring endpoint."""
    return metrics.latency_summary(Workspace.of(spark, data_dir).table("score_requests"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and p99 latency per endpoint version from quantile sketches."""
    return metrics.approx_latency_percentiles(
        Workspace.of(spark, data_dir).table("score_requests"))


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily state of the analysts' review work."""
    return feat.review_backlog(Workspace.of(spark, data_dir).table("analyst_decisions"))


def serving_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and model input: how far scored transactions have moved from the training data."""
    ws = Workspace.of(spark, data_dir)
    requests = ws.table("score_requests").select("TransactionID", F.date_format("requested_at", "yyyy-MM").alias("month"))
    return metrics.input_drift(requests.join(ws.features(), "TransactionID"), ws.features(), MODEL_INPUTS)
