"""Landing, cleaning and card-statistics jobs over a folder of input tables.

Every function takes ``(spark, data_dir)`` and returns the job's result as a
DataFrame; tables a job must write go under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as feat
from cardwatch.operators import quality
from cardwatch.operators.metrics import median_floor
from cardwatch.plans.workspace import Workspace
from cardwatch.session import data_path, scratch_path
from cardwatch.sources import messages as msg
from cardwatch.sources.tables import overwrite_table, read_landing

# Load instant used when no anchor is given: a fixed time keeps reloads
# reproducible; production callers pass the real load time.
DEFAULT_ANCHOR = dt.datetime(2024, 7, 1, 0, 0, 0)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every transaction id, before any quality rule."""
    return Workspace.of(spark, data_dir).deduplicated()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table: first arrival per id, then the amount and card drop rules."""
    return Workspace.of(spark, data_dir).silver()


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes and failures of each quality rule over the deduplicated rows."""
    return quality.expectation_report(Workspace.of(spark, data_dir).deduplicated())


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and time-offset range of the landing table."""
    return quality.landing_profile(Workspace.of(spark, data_dir).table("txn_landing"))


def card_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card count, mean amount and sample deviation over the silver rows."""
    return Workspace.of(spark, data_dir).behavior()


def load_landing_table(spark: SparkSession, data_dir: str,
                       anchor: dt.datetime = DEFAULT_ANCHOR) -> DataFrame:
    """Read raw files with the declared schema, anchor event time, replace the table.

    NaN amounts become null at ingest; the newest offset lands on ``anchor``.
    Returns the written table.
    """
    raw = read_landing(spark, data_path(data_dir, "txn_landing"))
    loaded = quality.anchor_event_time(quality.nan_to_null(raw, ["TransactionAmt"]), anchor)
    target = scratch_path(spark, "landing_table")
    overwrite_table(loaded, target)
    table = spark.read.parquet(target)
    # The load report: row count, column count and largest offset of the new table.
    quality.landing_profile(table.drop("event_time")).write.mode("overwrite") \
        .parquet(target + "_profile")
    return table


def order_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows numbered by time offset then id; exported as ordered files."""
    ws = Workspace.of(spark, data_dir)
    ordered = quality.order_chronologically(ws.table("txn_landing"))
    target = scratch_path(spark, "replay_export")
    # The numbered rows lie in sorted range partitions, so part files follow seq.
    ordered.write.parquet(target)
    return spark.read.parquet(target)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing row as one JSON message with explicit nulls and no key."""
    return msg.encode_json(Workspace.of(spark, data_dir).table("txn_landing"))


def upsert_corrections(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Merge records landed at or after ``cutoff`` into the table built before it.

    The current table keeps the earliest row per id before the cutoff; the
    updates keep the latest row per id from the cutoff on. The merge replaces
    matching ids and inserts new ones, and is written to a new location.
    """
    ws = Workspace.of(spark, data_dir)
    landing = ws.table("txn_landing").select(
        "TransactionID", "TransactionAmt", "card1", "addr1", "P_emaildomain", "landed_at")
    if cutoff is None:
        # Median landing instant, interpolated between the middle rows and
        # truncated to whole microseconds.
        cutoff_col = median_floor(landing.select(F.unix_micros("landed_at").alias("t")), "t").select(
            F.timestamp_micros("median").alias("_cutoff"))
    else:
        cutoff_col = spark.range(1).select(F.lit(cutoff).cast("timestamp").alias("_cutoff"))
    tagged = landing.crossJoin(F.broadcast(cutoff_col))
    before = tagged.where(F.col("landed_at") < F.col("_cutoff")).drop("_cutoff")
    after = tagged.where(F.col("landed_at") >= F.col("_cutoff")).drop("_cutoff")
    order = ["landed_at", "TransactionAmt", "card1", "addr1", "P_emaildomain"]
    current = quality.first_by_order(before.where(F.col("TransactionID").isNotNull()),
                                     ["TransactionID"], order)
    latest = (after.where(F.col("TransactionID").isNotNull())
                   .groupBy("TransactionID")
                   .agg(F.max_by(F.struct(*[c for c in after.columns if c != "TransactionID"]),
                                 F.struct(*order)).alias("_r"))
                   .select("TransactionID", "_r.*"))
    current_path = scratch_path(spark, "keyed_current")
    current.write.parquet(current_path)
    updates_path = scratch_path(spark, "keyed_updates")
    latest.write.parquet(updates_path)
    updates = spark.read.parquet(updates_path)
    feat.check_keys(updates, ["TransactionID"])
    merged = feat.merge_by_key(spark.read.parquet(current_path), updates, ["TransactionID"])
    target = scratch_path(spark, "keyed_merged")
    merged.write.parquet(target)
    return spark.read.parquet(target)
