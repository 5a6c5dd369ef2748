"""Corpus, index, similarity search and case-investigation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import graph, investigation, retrieval
from cardwatch.operators.features import lookup_rows
from cardwatch.operators.metrics import median_floor
from cardwatch.plans.features import requested_ids
from cardwatch.plans.model import RISK_THRESHOLD, risk_flags, trained_model
from cardwatch.plans.workspace import Workspace
from cardwatch.session import materialize, scratch_path
from cardwatch.sources import corpus as corp
from cardwatch.sources.snapshots import SnapshotTable
from cardwatch.sources.tables import write_csv


def _corpus(ws: Workspace) -> DataFrame:
    return ws.memo("corpus", lambda: corp.load_corpus(ws.table("case_docs")))


def _index(ws: Workspace) -> DataFrame:
    return ws.memo("policy_index", lambda: retrieval.embed_text(
        _corpus(ws), "chunk_id", "chunk_text"))


def _cutoff(ws: Workspace) -> DataFrame:
    return graph.size_cutoff(ws.card_graph())


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest live version of every document, one chunk row each; replaces the corpus table."""
    ws = Workspace.of(spark, data_dir)
    target = scratch_path(spark, "policy_chunks")
    _corpus(ws).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 200-word windows (step 150) of the current corpus."""
    return corp.chunk_documents(_corpus(Workspace.of(spark, data_dir)))


def _snapshots(ws: Workspace, cutoff=None):
    docs = ws.table("case_docs")
    if cutoff is None:
        c = median_floor(docs.select(F.unix_micros("updated_at").alias("t")), "t").select(
            F.timestamp_micros("median").alias("_c"))
    else:
        c = ws.spark.range(1).select(F.lit(cutoff).cast("timestamp").alias("_c"))
    early = docs.crossJoin(F.broadcast(c)).where(F.col("updated_at") < F.col("_c")).drop("_c")
    return corp.load_corpus(early), corp.load_corpus(docs)


def index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents inserted, updated or deleted since the earlier corpus snapshot."""
    before, after = _snapshots(Workspace.of(spark, data_dir))
    return corp.index_changes(before, after)


def sync_policy_index(index: SnapshotTable, corpus: DataFrame, encoder=None) -> DataFrame:
    """Bring a stored index in step with ``corpus`` and return it.

    Every chunk carries the hash of its document. Chunks whose document still
    has that text are kept as they are, those of edited and deleted documents
    go, and only new texts are cut and embedded.
    """
    live = corpus.select("doc_name", "chunk_text", F.sha2(F.coalesce("chunk_text", F.lit("")), 256).alias("doc_hash"))
    stored = index.read()
    new = live if stored is None else live.join(stored.select("doc_name", "doc_hash"), ["doc_name", "doc_hash"], "left_anti")
    new = materialize(new, "new_documents")
    chunks = corp.chunk_documents(new).withColumn("chunk_id", corp.chunk_id(F.col("doc_name"), F.col("chunk_no")))
    fresh = retrieval.embed_text(chunks, "chunk_id", "chunk_text", encoder=encoder).join(
        new.select("doc_name", "doc_hash"), "doc_name")
    if stored is not None:
        kept = stored.join(live.select("doc_name", "doc_hash"), ["doc_name", "doc_hash"], "left_semi")
        fresh = kept.unionByName(fresh.select(*kept.columns))
    index.overwrite(fresh)
    return index.read()


def build_policy_index(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Keep the vector index of policy documents and case notes between runs, in step with their table.

    ``store`` is the folder that holds the index; without it a new one is taken. A
    new index is first built from an earlier state of the documents and then
    brought up to date, as a later run would do.
    """
    index = SnapshotTable(spark, store or scratch_path(spark, "policy_index"))
    before, after = _snapshots(Workspace.of(spark, data_dir))
    for corpus in [after] if index.versions() is not None else [before, after]:
        result = sync_policy_index(index, corpus)
    return result.drop("doc_hash")


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus chunks and case search sentences in one hashed vector space."""
    ws = Workspace.of(spark, data_dir)
    chunks = _index(ws).select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"),
                               "embedding")
    cases = _cases(ws)
    qv = retrieval.embed_text(cases.select(F.col("transaction_id").cast("string").alias("id"),
                                           "query_text"), "id", "query_text")
    return chunks.unionByName(qv.select(F.lit("query").alias("kind"), "id", "embedding"))


def similarity_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact three nearest other vectors of the embeddings table."""
    return retrieval.similarity_topk(Workspace.of(spark, data_dir).table("embeddings"))


def similarity_topk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate three nearest other vectors with SimHash LSH."""
    return retrieval.similarity_topk_approx(Workspace.of(spark, data_dir).table("embeddings"))


def _cases(ws: Workspace) -> DataFrame:
    """Evaluation ids with a feature row, their graph context and search sentence."""
    found = lookup_rows(requested_ids(ws), ws.features())
    graph_ctx = ws.enrichment_card_graph().select("card1", "component_id",
                                                  F.col("component_size").alias("_g"))
    return (found.drop("component_size").join(graph_ctx, "card1", "left")
                 .withColumn("component_size", F.coalesce("_g", F.lit(1)).cast("bigint"))
                 .drop("_g")
                 .withColumn("query_text", investigation.query_text())
                 .withColumnRenamed("TransactionID", "transaction_id"))


def retrieval_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search sentence of every evaluation case that has a feature row."""
    return _cases(Workspace.of(spark, data_dir)).select("transaction_id", "query_text")


def generate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-template summaries (flag, escalate or likely false positive) of the cases."""
    ws = Workspace.of(spark, data_dir)
    ids = _cases(ws).select("transaction_id")
    out = investigation.investigate(ids, ws.features(), ws.enrichment_card_graph(), _index(ws),
                                    _cutoff(ws))
    return out.select("transaction_id", "verdict", "summary")


def build_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instruction text a language model would receive for each case."""
    ws = Workspace.of(spark, data_dir)
    captured: list[DataFrame] = []

    def capture(prompts: DataFrame) -> DataFrame:
        captured.append(prompts)
        return prompts.select("transaction_id", F.lit(None).cast("string").alias("summary"))

    investigation.investigate(_cases(ws).select("transaction_id"), ws.features(),
                              ws.enrichment_card_graph(), _index(ws), _cutoff(ws),
                              writer=capture)
    return captured[0]


def investigate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigate every evaluation id: context, passages, verdict and summary."""
    ws = Workspace.of(spark, data_dir)
    return investigation.investigate(requested_ids(ws).select(
        F.col("TransactionID").alias("transaction_id")), ws.features(),
        ws.enrichment_card_graph(), _index(ws), _cutoff(ws))


def investigate_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigate the whole review queue in one job, keeping queue rank."""
    from cardwatch.operators.features import review_queue
    ws = Workspace.of(spark, data_dir)
    queue = review_queue(ws.features()).select("rank",
                                               F.col("TransactionID").alias("transaction_id"))
    out = investigation.investigate(queue.select("transaction_id"), ws.features(),
                                    ws.enrichment_card_graph(), _index(ws), _cutoff(ws))
    return queue.join(out, "transaction_id").select("rank", *out.columns)


def investigate_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigate every flagged transaction that has no logged run yet."""
    ws = Workspace.of(spark, data_dir)
    flagged = risk_flags(spark, data_dir).select(F.col("TransactionID").alias("transaction_id"))
    new = flagged.join(ws.table("agent_summaries").select("transaction_id"), "transaction_id", "left_anti")
    return investigation.investigate(new, ws.features(), ws.enrichment_card_graph(), _index(ws), _cutoff(ws))


def _evaluation(ws: Workspace) -> DataFrame:
    def run_cases(ids: DataFrame) -> DataFrame:
        return investigation.investigate(ids, ws.features(), ws.enrichment_card_graph(), _index(ws), _cutoff(ws))
    return ws.memo("agent_evaluation", lambda: investigation.evaluate_agent(
        ws.table("eval_cases"), ws.table("agent_summaries"), run_cases))


def evaluate_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does each case's summary mention the expected verdict; cases without a logged run are investigated.

    The results and their agreement are also exported as CSV with a header.
    """
    results = _evaluation(Workspace.of(spark, data_dir))
    target = scratch_path(spark, "agent_eval_results")
    write_csv(results, target)
    write_csv(investigation.verdict_agreement(results), target + "_agreement")
    return results


def verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, total and agreement rate of the evaluation."""
    return investigation.verdict_agreement(_evaluation(Workspace.of(spark, data_dir)))


def agent_trigger_new_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run: investigate newly scored high-risk ids not yet investigated.

    The request log is read as a stream, so a later run only picks up
    requests that arrived since; ids with a logged summary are skipped.
    """
    from cardwatch.plans.streams import REQUESTS_GLOB
    from cardwatch.schemas import SCORE_REQUEST_SCHEMA
    from cardwatch.streaming.jobs import investigate_new_flags
    ws = Workspace.of(spark, data_dir)
    trained = trained_model(spark, data_dir)
    features, card_graph, index, cutoff = (ws.features(), ws.enrichment_card_graph(),
                                           _index(ws), _cutoff(ws))

    def run_cases(ids: DataFrame) -> DataFrame:
        return investigation.investigate(ids, features, card_graph, index, cutoff)

    result = investigate_new_flags(
        spark, data_dir, SCORE_REQUEST_SCHEMA, features, trained.path,
        ws.table("agent_summaries"), run_cases, scratch_path(spark, "agent_runs"),
        scratch_path(spark, "agent_runs_checkpoint"), RISK_THRESHOLD, glob=REQUESTS_GLOB)
    if result is None:
        return run_cases(spark.createDataFrame([], "transaction_id bigint"))
    return result
