"""Card-graph jobs: edges, propagation, components and ring candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import graph
from cardwatch.operators.features import decisions_to_labels
from cardwatch.plans.workspace import Workspace
from cardwatch.session import scratch_path


def card_entity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected card-address and card-domain edges, both directions."""
    return Workspace.of(spark, data_dir).edges()


def propagate_labels_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of minimum-label propagation from own ids."""
    ws = Workspace.of(spark, data_dir)
    return graph.propagate_rounds(ws.edges(), 1, indexed=ws.indexed_edges())


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with the least vertex id of its connected component."""
    return Workspace.of(spark, data_dir).components()


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels and changed vertices after each of the job's rounds."""
    return Workspace.of(spark, data_dir).enrichment_trace()


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices (and cards) per converged component."""
    return graph.component_sizes(Workspace.of(spark, data_dir).components())


def card_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card with an edge: converged component id and size."""
    return Workspace.of(spark, data_dir).card_graph()


def graph_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled enrichment: twelve propagation rounds, card table written.

    Also computes the per-round trace and the twenty largest components,
    which the job reports alongside the table it writes.
    """
    ws = Workspace.of(spark, data_dir)
    table = ws.enrichment_card_graph()
    target = scratch_path(spark, "card_graph_features")
    table.write.parquet(target)
    written = spark.read.parquet(target)
    ws.enrichment_trace().write.parquet(target + "_trace")
    graph.top_components(written).write.parquet(target + "_top")
    return written


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest components of the enrichment job's card table."""
    return graph.top_components(Workspace.of(spark, data_dir).enrichment_card_graph())


def large_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged components above the 95th percentile of component sizes."""
    return Workspace.of(spark, data_dir).large_components()


def linked_card_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness of every linked card to the cards of transactions that analysts confirmed as fraud."""
    ws = Workspace.of(spark, data_dir)
    fraud = decisions_to_labels(ws.table("analyst_decisions")).where("label = 1").select("TransactionID")
    return graph.linked_card_risk(ws.edges(), ws.silver().join(fraud, "TransactionID", "left_semi"))
