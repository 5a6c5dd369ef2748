"""Derived tables of one data folder, built once per session and state of its files.

Jobs downstream of the clean table, the graph or the feature table read them
from here. Each table is written under the session's checkpoint folder the
first time it is asked for, the way the scheduled jobs hand tables to each
other, so a lost executor never forces a long recomputation.
"""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import behavior, features, graph, quality
from cardwatch.schemas import LANDING_SCHEMA
from cardwatch.session import apply_job_conf, checkpoint_root, materialize
from cardwatch.sources.tables import read_table

# Rounds of the scheduled graph enrichment job.
ENRICHMENT_ROUNDS = 12


def files_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number of files under a folder and a checksum of their names, sizes and times; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(each)).first())


class Workspace:
    _lock = threading.Lock()
    _open: dict[tuple[str, str], tuple[tuple, "Workspace"]] = {}

    def __init__(self, spark: SparkSession, data_dir: str, landed_before: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.landed_before = landed_before
        self._tables: dict[str, DataFrame] = {}
        self._objects: dict[str, object] = {}
        apply_job_conf(spark)
        checkpoint_root(spark)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """The folder's workspace; a new one once its files have changed."""
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
        state = files_state(spark, data_dir)
        with cls._lock:
            known, ws = cls._open.get(key, (None, None))
            if known != state:
                ws = Workspace(spark, data_dir)
                cls._open[key] = state, ws
            return ws

    @classmethod
    def forget(cls) -> None:
        """Drop every remembered table (the next request rebuilds it)."""
        with cls._lock:
            cls._open.clear()

    def table(self, name: str) -> DataFrame:
        if name == "txn_landing":
            landing = read_table(self.spark, self.data_dir, name, schema=LANDING_SCHEMA)
            return landing if self.landed_before is None else landing.where(
                F.col("landed_at") < F.lit(self.landed_before.astimezone(dt.timezone.utc)))
        return read_table(self.spark, self.data_dir, name)

    def as_of(self, cutoff: dt.datetime) -> "Workspace":
        """The derived tables as they were when only transactions landed before ``cutoff`` were there."""
        return self.remember(f"as of {cutoff.isoformat()}", lambda: Workspace(self.spark, self.data_dir, cutoff))

    def memo(self, name: str, build) -> DataFrame:
        """The table ``build()`` returns, written once and read back on later calls."""
        if name not in self._tables:
            self._tables[name] = materialize(build(), name)
        return self._tables[name]

    def remember(self, name: str, build):
        """Memoise an object that is not a table (a fitted model, say)."""
        if name not in self._objects:
            self._objects[name] = build()
        return self._objects[name]

    # Clean transactions and statistics -------------------------------------
    def deduplicated(self) -> DataFrame:
        return self.memo("deduplicated",
                          lambda: quality.dedup_transactions(self.table("txn_landing")))

    def silver(self) -> DataFrame:
        """The deduplicated table filtered by the drop rules.

        Not written separately: the rule predicates push down into the scan
        of the written deduplicated table, which saves a second full copy.
        """
        return quality.expect_or_drop(self.deduplicated())

    def behavior(self) -> DataFrame:
        return self.memo("card_behavior", lambda: behavior.card_behavior(self.silver()))

    def enriched(self) -> DataFrame:
        return self.memo("enriched",
                          lambda: behavior.enrich_transactions(self.silver(), self.behavior()))

    # Graph -----------------------------------------------------------------
    def edges(self) -> DataFrame:
        return self.memo("edges", lambda: graph.card_entity_edges(self.silver()))

    def indexed_edges(self) -> tuple[DataFrame, DataFrame]:
        """Edges on numbered vertices plus the id map, shared by both labellings."""
        def build():
            int_edges, id_map = graph.index_vertices(self.edges())
            return materialize(int_edges, "int_edges"), materialize(id_map, "vertex_ids")
        return self.remember("indexed_edges", build)

    def enrichment_labels(self) -> DataFrame:
        """Labels after the scheduled job's fixed number of propagation rounds.

        Each round's checkpointed labels are kept for the convergence trace.
        """
        def build():
            rounds: list[DataFrame] = []
            final = graph.propagate_rounds(self.edges(), ENRICHMENT_ROUNDS,
                                           lambda i, labels: rounds.append(labels),
                                           indexed=self.indexed_edges())
            self._objects["enrichment_rounds"] = rounds
            return final
        return self.memo("labels_fixed_rounds", build)

    def enrichment_trace(self) -> DataFrame:
        """Distinct labels and changed vertices after each enrichment round."""
        self.enrichment_labels()
        return graph.trace_rows(self._objects["enrichment_rounds"])

    def enrichment_card_graph(self) -> DataFrame:
        return self.memo("card_graph_fixed_rounds", lambda: graph.card_graph_features(
            self.enrichment_labels(), label="label"))

    def components(self) -> DataFrame:
        """Converged labels: least vertex id of each connected component."""
        return self.memo("components", lambda: graph.connected_components(
            self.edges(), indexed=self.indexed_edges()))

    def card_graph(self) -> DataFrame:
        return self.memo("card_graph", lambda: graph.card_graph_features(self.components()))

    def large_components(self) -> DataFrame:
        return self.memo("large_components", lambda: graph.large_components(self.card_graph()))

    # Features --------------------------------------------------------------
    def features(self) -> DataFrame:
        """The feature table; of a transaction only the columns that it needs meet the card statistics."""
        return self.memo("features", lambda: features.assemble_features(
            behavior.enrich_transactions(self.silver().select("TransactionID", "card1", "TransactionAmt"), self.behavior()),
            self.enrichment_card_graph()))

    def labels(self) -> DataFrame:
        return self.memo("labels", lambda: features.label_table(self.silver()))
