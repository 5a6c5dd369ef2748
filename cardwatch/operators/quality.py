"""Deduplication, quality rules and profiling of the transaction feed.

The clean ("silver") table keeps the first arrival of every TransactionID and
then applies the drop rules to that row, so a bad first arrival is not
replaced by a later re-send.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.rules import Rule, drop_rules_predicate, transaction_rules

# Arrival order: earliest landing time first. The remaining fields only make
# the choice among distinct rows landed at the same instant deterministic.
ARRIVAL_ORDER = ["landed_at", "TransactionDT", "TransactionAmt", "ProductCD", "card1", "card4",
                 "card6", "addr1", "addr2", "dist1", "P_emaildomain", "R_emaildomain",
                 "merchant_category", "isFraud"]


def first_by_order(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, nulls first).

    Spark plans the rank filter as a limit per partition before the shuffle,
    so of a key's repeated rows one per partition travels.
    """
    first = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")


def dedup_transactions(landing: DataFrame, key: str = "TransactionID",
                       order: list[str] | None = None) -> DataFrame:
    """Keep the first arrival of every transaction id, before any quality rule."""
    order = order or [c for c in ARRIVAL_ORDER if c in landing.columns]
    return first_by_order(landing.where(F.col(key).isNotNull()), [key], order)


def expect_or_drop(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Drop rows failing any ``drop`` rule; ``warn`` rules keep the row."""
    return df.where(drop_rules_predicate(rules))


def clean_transactions(landing: DataFrame) -> DataFrame:
    """The silver table: first arrival per id, then the drop rules."""
    return expect_or_drop(dedup_transactions(landing))


def expectation_report(deduplicated: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Passes and failures of each rule over the deduplicated rows.

    One pass computes every count; the result is unpivoted to one row per rule.
    """
    rules = rules if rules is not None else transaction_rules()
    aggs: list[Column] = []
    for rule in rules:
        aggs.append(F.count_if(rule.predicate).alias(f"{rule.name}__passed"))
        aggs.append(F.count_if(~rule.predicate).alias(f"{rule.name}__failed"))
    counts = deduplicated.agg(*aggs)
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                     F.col(f"{r.name}__passed").alias("passed"),
                     F.col(f"{r.name}__failed").alias("failed")) for r in rules]
    return counts.select(F.inline(F.array(*rows)))


def landing_profile(landing: DataFrame) -> DataFrame:
    """Row count, column count and time-offset range of the landing table."""
    return landing.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(landing.columns)).cast("int").alias("column_count"),
        F.min("TransactionDT").alias("min_transaction_dt"),
        F.max("TransactionDT").alias("max_transaction_dt"),
        F.count_distinct("TransactionID").alias("distinct_transaction_ids"),
    )


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by null in floating-point columns (NaN compares above 0 in Spark)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(~F.isnan(F.col(c)), F.col(c)))
    return out


def anchor_event_time(df: DataFrame, anchor, offset: str = "TransactionDT",
                      out: str = "event_time") -> DataFrame:
    """``event_time = anchor - max(offset) + offset`` seconds.

    The maximum is a one-row aggregate joined back by broadcast, so it stays
    inside the plan instead of travelling through the driver.
    """
    mx = df.agg(F.max(offset).alias("_max_offset"))
    anchor_col = F.lit(anchor).cast("timestamp")
    return (df.crossJoin(F.broadcast(mx))
              .withColumn(out, F.timestamp_add(
                  "SECOND", F.col(offset) - F.col("_max_offset"), anchor_col))
              .drop("_max_offset"))


def order_chronologically(landing: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number every row by TransactionDT then TransactionID for a replay export.

    A range partition plus per-partition sort gives a total order without
    one task; ``seq`` is built from per-partition counts offset by the
    counts of earlier partitions (``zipWithIndex`` style, no global window).
    """
    spark = landing.sparkSession
    rows = (landing.select("TransactionID", "TransactionDT",
                           F.when(~F.isnan("TransactionAmt"), F.col("TransactionAmt"))
                            .alias("TransactionAmt")))
    n = partitions or spark.sparkContext.defaultParallelism
    ordered = (rows.repartitionByRange(n, "TransactionDT", "TransactionID")
                   .sortWithinPartitions("TransactionDT", "TransactionID"))
    # Rows of one partition get consecutive ids starting at pid << 33; the
    # offset from the partition's first id is the position inside it. The
    # frame is checkpointed so both uses below see the same range bounds.
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mono", F.monotonically_increasing_id())
                     .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mono").alias("_first"))
    # One row per partition, so the unpartitioned running sum stays tiny.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_first", "_before")), "_pid")
                  .select((F.col("_before") + F.col("_mono") - F.col("_first") + 1)
                          .cast("bigint").alias("seq"),
                          "TransactionID", "TransactionDT", "TransactionAmt"))
