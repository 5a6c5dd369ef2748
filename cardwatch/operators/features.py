"""Feature table, labels, keyed lookups and the analyst review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize

FEATURE_COLUMNS = ["TransactionID", "card1", "TransactionAmt", "avg_amt", "stddev_amt",
                   "component_size"]


def assemble_features(enriched: DataFrame, card_graph: DataFrame) -> DataFrame:
    """Per transaction: card, amount, card statistics and component size.

    Cards without an edge are not in the graph table and get size 1.
    """
    sizes = card_graph.select("card1", "component_size")
    return (enriched.join(sizes, "card1", "left")
                    .select("TransactionID", "card1", "TransactionAmt", "avg_amt", "stddev_amt",
                            F.coalesce("component_size", F.lit(1)).cast("bigint")
                             .alias("component_size")))


def label_table(enriched: DataFrame) -> DataFrame:
    """The label kept apart from the features: (TransactionID, isFraud)."""
    return enriched.select("TransactionID", "isFraud")


class KeyViolation(ValueError):
    """A keyed table would receive a null or repeated key."""


def check_keys(df: DataFrame, keys: list[str]) -> None:
    """Reject null or repeated keys (one aggregate pass over the keys)."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    stats = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                   F.max(null_key.cast("int")).alias("nulls"))
               .agg(F.max("n").alias("max_n"), F.max("nulls").alias("any_null"))
               .first())
    if stats is None or stats["max_n"] is None:
        return
    if stats["any_null"]:
        raise KeyViolation(f"null key in {keys}")
    if stats["max_n"] > 1:
        raise KeyViolation(f"repeated key in {keys}")


def merge_by_key(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: rows of ``updates`` replace matching keys, new keys are added, none deleted.

    Expressed as an anti join plus union so it runs on plain Parquet; the
    caller writes the result to a new location (never over its input).
    """
    if current is None:
        return updates
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def lookup_rows(requested: DataFrame, table: DataFrame, key: str = "TransactionID") -> DataFrame:
    """Rows of ``table`` whose key is requested; unknown ids yield nothing.

    A semi join, so a request repeated many times still returns one row.
    """
    ids = requested.select(key).where(F.col(key).isNotNull())
    return table.join(ids, key, "left_semi")


def related_accounts(requests: DataFrame, card_graph: DataFrame) -> DataFrame:
    """Component id and size of each requested card; (null, 1) when it has no edge."""
    graph = card_graph.select("card1", "component_id", "component_size")
    return (requests.join(graph, "card1", "left")
                    .select(F.col("TransactionID").alias("transaction_id"), "card1",
                            "component_id",
                            F.coalesce("component_size", F.lit(1)).cast("bigint")
                             .alias("component_size")))


def linked_cards(cases: DataFrame, silver: DataFrame, identity: DataFrame) -> DataFrame:
    """For each case the other cards that share an address or device with its card, and their known fraud.

    ``cases`` has ``TransactionID`` and ``card1``. The search starts from the
    few values of the cases' own cards. That table is written first, so Spark
    knows its size: it broadcasts it while it is small, and then no value is
    shuffled however many cards use it, and splits crowded values otherwise.
    Cases on the same card are searched once.
    """
    addresses = silver.select("card1", F.lit("address").alias("kind"), F.col("addr1").cast("string").alias("value"))
    devices = (silver.select("TransactionID", "card1").join(identity.select("TransactionID", "device_fp"), "TransactionID")
                     .select("card1", F.lit("device").alias("kind"), F.col("device_fp").alias("value")))
    uses = materialize(addresses.unionByName(devices).where(F.col("value").isNotNull() & F.col("card1").isNotNull())
                                .distinct(), "card_values")
    own = cases.select("card1").where(F.col("card1").isNotNull()).distinct()
    asked = materialize(uses.join(own, "card1"), "case_card_values")
    links = (uses.withColumnRenamed("card1", "linked_card").join(asked, ["kind", "value"])
                 .where(F.col("linked_card") != F.col("card1")).groupBy("card1", "linked_card")
                 .agg(F.count_if(F.col("kind") == "address").alias("n_addresses"),
                      F.count_if(F.col("kind") == "device").alias("n_devices")))
    fraud = silver.groupBy(F.col("card1").alias("linked_card")).agg(F.count_if(F.col("isFraud") == 1).alias("fraud_txns"))
    return cases.select("TransactionID", "card1").join(links.join(fraud, "linked_card"), "card1").select(
        "TransactionID", "card1", "linked_card", "n_addresses", "n_devices", "fraud_txns")


def amount_over_average(features: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Rows whose amount exceeds ``ratio`` times the card average (strict)."""
    return features.where(F.col("TransactionAmt") > F.lit(ratio) * F.col("avg_amt"))


def review_queue(features: DataFrame, ratio: float = 2.0, limit: int = 50) -> DataFrame:
    """The analyst queue: most extreme amount-to-average ratio first, ties by id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge,
    so only ``limit`` rows per partition travel.
    """
    flagged = amount_over_average(features, ratio).withColumn(
        "_ratio", F.col("TransactionAmt") / F.col("avg_amt"))
    top = flagged.orderBy(F.desc("_ratio"), F.asc("TransactionID")).limit(limit)
    w = Window.orderBy(F.desc("_ratio"), F.asc("TransactionID"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "TransactionID",
                      "card1", "TransactionAmt", "avg_amt", "component_size")


def risk_flags(scored: DataFrame, threshold: float, score: str = "probability") -> DataFrame:
    """Scored rows above ``threshold``: the transactions sent to investigation.

    Works on a batch or a streaming DataFrame (a stateless filter).
    """
    return scored.where(F.col(score) > F.lit(threshold))


def flagged_transactions(scored: DataFrame, threshold: float) -> DataFrame:
    """One row per transaction scored above ``threshold``, with the time it was first asked for.

    ``scored`` has ``TransactionID``, ``probability`` and ``requested_at``, one row per request.
    """
    return (risk_flags(scored, threshold).groupBy("TransactionID")
            .agg(F.max("probability").alias("probability"), F.min("requested_at").alias("first_requested_at")))


def new_flags(features: DataFrame, investigated: DataFrame, ratio: float = 2.0,
              investigated_key: str = "transaction_id") -> DataFrame:
    """Flagged rows not yet investigated (anti join against the investigated ids)."""
    done = investigated.select(F.col(investigated_key).alias("TransactionID"))
    return (amount_over_average(features, ratio)
            .join(done, "TransactionID", "left_anti")
            .select("TransactionID", "card1", "TransactionAmt"))


def training_set(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Every label row with its five model inputs (null when the id has no feature row)."""
    inputs = features.select("TransactionID", "card1", "TransactionAmt", "avg_amt",
                             "stddev_amt", "component_size")
    return (labels.join(inputs, "TransactionID", "left")
                  .select("TransactionID", "card1", "TransactionAmt", "avg_amt", "stddev_amt",
                          "component_size", "isFraud"))


# Recognised analyst decisions (compared trimmed and lower-cased) and the
# retraining label each gives; pending gives none.
DECISION_LABELS = {
    "approve as fraud": 1,
    "dismiss as false positive": 0,
    "pending": None,
}


def recognised_decisions(decisions: DataFrame) -> DataFrame:
    """Audit log entries with a recognised decision, once each, as ``_label``: 1, 0, or -1 for pending."""
    text = F.lower(F.regexp_replace("decision", r"^\s+|\s+$", ""))
    label = F.lit(None).cast("int")
    for phrase, value in DECISION_LABELS.items():
        label = F.when(text == phrase, F.lit(value if value is not None else -1)).otherwise(label)
    return decisions.withColumn("_label", label).where(F.col("_label").isNotNull()).dropDuplicates(["decision_id"])


def decisions_to_labels(decisions: DataFrame) -> DataFrame:
    """The latest recognised decision per transaction, as a retraining label.

    Ties on time go to the larger decision id; a latest ``pending`` gives no
    label. ``max_by`` runs as a partial aggregate, so a transaction with a
    long audit trail is reduced map-side.
    """
    latest = recognised_decisions(decisions).groupBy("TransactionID").agg(
        F.max_by(F.struct("_label", "decided_at", "decision_id"),
                 F.struct("decided_at", "decision_id")).alias("d"))
    return (latest.where(F.col("d._label") >= 0)
                  .select("TransactionID", F.col("d._label").cast("int").alias("label"),
                          F.col("d.decided_at").alias("decided_at"),
                          F.col("d.decision_id").alias("decision_id")))


def review_backlog(decisions: DataFrame) -> DataFrame:
    """Per UTC day the cases opened, decided and still waiting, and since when the oldest one waits.

    A case's entries are first reduced to its last one of each day. That entry
    holds until the next day with one, so it waits on all days between if it is
    pending. Waiting times are grouped by their first and last day before they
    are spread over the days, so the work there depends on the calendar only.
    """
    daily = recognised_decisions(decisions).groupBy("TransactionID", F.to_date("decided_at").alias("day")).agg(
        F.max_by(F.struct("_label", "decided_at"), F.struct("decided_at", "decision_id")).alias("last"),
        F.max((F.col("_label") >= 0).cast("int")).alias("decided"))
    case = Window.partitionBy("TransactionID").orderBy("day")
    daily = materialize(daily.select("day", "decided", "last", F.lead("day").over(case).alias("next"),
                                     (F.row_number().over(case) == 1).cast("int").alias("opened")), "case_days")
    days = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    counts = daily.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("decided").alias("decided"))
    end = daily.agg(F.max("day").alias("end"))
    spans = (daily.where("last._label = -1").crossJoin(F.broadcast(end))
                  .select("day", F.coalesce(F.date_sub("next", 1), "end").alias("upto"), "last.decided_at")
                  .groupBy("day", "upto").agg(F.count(F.lit(1)).alias("n"), F.min("decided_at").alias("since")))
    waiting = spans.select(F.explode(F.sequence("day", "upto")).alias("day"), "n", "since").groupBy("day").agg(
        F.sum("n").alias("waiting"), F.min("since").alias("waiting_since"))
    return days.join(counts, "day", "left").join(waiting, "day", "left").select(
        "day", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("opened", "decided", "waiting")), "waiting_since")
