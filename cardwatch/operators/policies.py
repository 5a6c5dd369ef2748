"""Card-testing and account-takeover policy rules.

Time is the ``TransactionDT`` offset in seconds. Rows at the same instant
are never earlier than each other. Look-back frames run as sliding frames on
time buckets while frames are sparse, and as bucketed running totals when a
key is dense (:mod:`cardwatch.operators.timewindows`), so a card with a huge
share of the feed costs linear work split across tasks by time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.timewindows import (bucketed_frame, frame_is_sparse,
                                             prefix_aggregates, range_distinct_count,
                                             window_distinct_count, window_sum)

TIME = "TransactionDT"


def small_txn_velocity(silver: DataFrame, under: float = 5.0, seconds: int = 600,
                       at_least: int = 3) -> DataFrame:
    """Small charges that complete ``at_least`` small charges on a card within ``seconds``.

    The frame is [t - seconds, t] on small rows of the same card, both ends
    and same-instant rows included.
    """
    small = silver.where(F.col("TransactionAmt") < under).select("TransactionID", "card1", TIME)
    counted = window_sum(small, ["card1"], TIME, seconds, 0,
                        {"small_count_10m": F.lit(1).cast("bigint")})
    return (counted.where(F.col("small_count_10m") >= at_least)
                   .select("TransactionID", "card1", TIME,
                           F.col("small_count_10m").cast("bigint")))


def card_testing_flags(bursts: DataFrame, card_graph: DataFrame,
                       large: DataFrame) -> DataFrame:
    """Bursts on cards whose component is one of the large components."""
    big_cards = card_graph.join(large.select("component_id"), "component_id", "left_semi")
    return (bursts.select("TransactionID", "card1")
                  .join(big_cards.select("card1", "component_id", "component_size"), "card1")
                  .select("TransactionID", "card1", "component_id", "component_size"))


def ring_escalation(silver: DataFrame, bursts: DataFrame, identity: DataFrame,
                    min_cards: int = 2) -> DataFrame:
    """Addresses or device fingerprints shared by ``min_cards`` or more bursting cards."""
    bursting = bursts.select("card1").distinct()
    rows = silver.select("TransactionID", "card1", "addr1").join(bursting, "card1", "left_semi")
    addr_uses = rows.where(F.col("addr1").isNotNull()).select(
        F.lit("addr1").alias("attribute"), F.col("addr1").cast("string").alias("value"), "card1")
    dev_uses = (rows.join(identity.select("TransactionID", "device_fp"), "TransactionID")
                    .where(F.col("device_fp").isNotNull())
                    .select(F.lit("device_fp").alias("attribute"),
                            F.col("device_fp").alias("value"), "card1"))
    return (addr_uses.unionByName(dev_uses).distinct()
                     .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_cards"))
                     .where(F.col("n_cards") >= min_cards))


def card_fanout(silver: DataFrame, seconds: int = 3600,
                attributes: tuple[tuple[str, str], ...] = (("n_categories", "merchant_category"),
                                                            ("n_addresses", "addr1"),
                                                            ("n_domains", "P_emaildomain"))
                ) -> DataFrame:
    """Distinct values of each attribute on the card within [t - seconds, t]."""
    rows = silver.select("TransactionID", "card1", TIME, *[c for _, c in attributes])
    if frame_is_sparse(rows, ["card1"], TIME, seconds):
        # One sliding pass computes every attribute.
        framed = bucketed_frame(rows, TIME, seconds)
        w = Window.partitionBy("card1", "_bucket").orderBy(TIME).rangeBetween(-seconds, 0)
        out = framed
        for name, col in attributes:
            out = out.withColumn(name, F.size(F.collect_set(col).over(w)).cast("bigint"))
        return out.where(~F.col("_halo")).select("TransactionID", "card1",
                                                 *[n for n, _ in attributes])
    out = silver.select("TransactionID", "card1")
    for name, col in attributes:
        out = out.join(range_distinct_count(rows, ["card1"], TIME, col, seconds, name,
                                            "TransactionID"), "TransactionID")
    return out.select("TransactionID", "card1", *[n for n, _ in attributes])


def device_fanout(silver: DataFrame, identity: DataFrame, seconds: int = 3600) -> DataFrame:
    """Distinct device fingerprints used on the card within [t - seconds, t].

    Fingerprints come from the device record of each transaction (a left
    join; transactions without a record add no device). Many devices on one
    card in a short period is a card-testing signal.
    """
    devices = identity.select("TransactionID", "device_fp")
    rows = (silver.select("TransactionID", "card1", TIME)
                  .join(devices, "TransactionID", "left"))
    counts = window_distinct_count(rows, ["card1"], TIME, "device_fp", seconds, "n_devices",
                                  "TransactionID")
    return silver.select("TransactionID", "card1").join(counts, "TransactionID") \
                 .select("TransactionID", "card1", "n_devices")


def amount_outliers(enriched: DataFrame, k: float = 3.0) -> DataFrame:
    """Amounts above mean + k deviations of the card (strict), with the ratio to the mean."""
    return (enriched.where(F.col("TransactionAmt")
                           > F.col("avg_amt") + F.lit(k) * F.col("stddev_amt"))
                    .select("TransactionID", "card1", "TransactionAmt", "avg_amt", "stddev_amt",
                            F.try_divide("TransactionAmt", "avg_amt").alias("amount_ratio")))


def first_seen(silver: DataFrame, attributes: tuple[tuple[str, str], ...] = (
        ("new_domain", "P_emaildomain"), ("new_address", "addr1"))) -> DataFrame:
    """Flags values (byte for byte) never seen on the card at an earlier time.

    A value is new when it is present, the card has an earlier row, and no
    earlier row of the card carries it. First-use times come from grouped
    minima (combined map-side) joined back.
    """
    rows = silver.select("TransactionID", "card1", TIME, *[c for _, c in attributes])
    card_first = silver.groupBy("card1").agg(F.min(TIME).alias("_card_first"))
    out = rows.join(card_first, "card1")
    for name, col in attributes:
        first_use = silver.where(F.col(col).isNotNull()).groupBy("card1", col).agg(
            F.min(TIME).alias(f"_first_{name}"))
        out = out.join(first_use, ["card1", col], "left")
        out = out.withColumn(name, F.col(col).isNotNull()
                             & (F.col("_card_first") < F.col(TIME))
                             & (F.col(f"_first_{name}") >= F.col(TIME)))
    return out.select("TransactionID", "card1", *[n for n, _ in attributes])


def takeover_flags(outliers: DataFrame, seen: DataFrame, silver: DataFrame) -> DataFrame:
    """Outliers that also use a new domain; routed to review, never blocked."""
    new_dom = seen.where(F.col("new_domain")).select("TransactionID")
    return (outliers.join(new_dom, "TransactionID", "left_semi")
                    .join(silver.select("TransactionID", "P_emaildomain"), "TransactionID")
                    .select("TransactionID", "card1", "P_emaildomain", "amount_ratio",
                            F.lit("review").alias("action")))


def burst_then_purchase(silver: DataFrame, bursts: DataFrame, at_least: float = 100.0,
                        seconds: int = 1800) -> DataFrame:
    """Purchases of at least ``at_least`` within ``seconds`` after a burst row on the card.

    ``last_burst_dt`` is the latest burst time in [t - seconds, t): the
    latest strictly earlier burst (a running maximum), kept when it is
    recent enough.
    """
    burst_ids = bursts.select("TransactionID", F.lit(True).alias("_burst"))
    rows = (silver.select("TransactionID", "card1", TIME, "TransactionAmt")
                  .join(burst_ids, "TransactionID", "left")
                  .where(F.col("_burst").isNotNull() | (F.col("TransactionAmt") >= at_least)))
    latest = prefix_aggregates(rows, ["card1"], TIME,
                               {"last_burst_dt": (F.when(F.col("_burst"), F.col(TIME)), "max")})
    return (latest.where((F.col("TransactionAmt") >= at_least)
                         & (F.col("last_burst_dt") >= F.col(TIME) - seconds))
                  .select("TransactionID", "card1", "TransactionAmt",
                          F.col("last_burst_dt").cast("bigint"),
                          (F.col(TIME) - F.col("last_burst_dt")).cast("bigint")
                           .alias("seconds_after")))


def shared_address_cards(silver: DataFrame, hours: int = 48) -> DataFrame:
    """Cards whose first use of an address follows other cards' first use within ``hours``.

    First use per (card, address) is a grouped minimum; other cards whose
    first use of the address lies in [f - window, f] are counted with
    running totals per address, so a reshipping address used by millions of
    cards stays linear work.
    """
    seconds = hours * 3600
    first = (silver.where(F.col("addr1").isNotNull())
                   .groupBy("card1", "addr1").agg(F.min(TIME).alias("first_dt")))
    counted = window_sum(first, ["addr1"], "first_dt", seconds, 0,
                        {"_n": F.lit(1).cast("bigint")})
    return (counted.withColumn("other_cards", F.col("_n") - 1)
                   .where(F.col("other_cards") >= 1)
                   .select("card1", "addr1", F.col("first_dt").cast("bigint"),
                           F.col("other_cards").cast("bigint")))


def repeat_large_purchases(enriched: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Large purchases preceded by earlier large ones on the card in the same category."""
    large = enriched.where((F.col("TransactionAmt") >= F.lit(ratio) * F.col("avg_amt"))
                           & F.col("merchant_category").isNotNull())
    rows = large.select("TransactionID", "card1", "merchant_category", TIME)
    prior = prefix_aggregates(rows, ["card1", "merchant_category"], TIME,
                              {"prior_large": (F.lit(1).cast("bigint"), "sum"),
                               "_last_dt": (F.col(TIME), "max")})
    return (prior.where(F.col("prior_large") >= 1)
                 .select("TransactionID", "card1", "merchant_category",
                         F.col("prior_large").cast("bigint"),
                         (F.col(TIME) - F.col("_last_dt")).cast("bigint").alias("gap_seconds")))


RULE_NAMES = ["card_testing", "burst", "takeover", "outlier", "burst_purchase"]


def policy_flags_union(rule_outputs: dict[str, DataFrame], silver: DataFrame) -> DataFrame:
    """One row per transaction hit by any rule, a flag per rule and the number of hits.

    The rule outputs are tagged and unioned, then grouped once by id.
    """
    tagged = None
    for name in RULE_NAMES:
        ids = rule_outputs[name].select("TransactionID").distinct().withColumn("_rule", F.lit(name))
        tagged = ids if tagged is None else tagged.unionByName(ids)
    flags = tagged.groupBy("TransactionID").agg(
        *[F.max(F.col("_rule") == name).alias(name) for name in RULE_NAMES])
    out = flags.join(silver.select("TransactionID", "card1"), "TransactionID", "left")
    n = sum(F.col(name).cast("int") for name in RULE_NAMES)
    return out.select("TransactionID", "card1", *RULE_NAMES, n.cast("int").alias("n_rules"))


def rule_precision_report(flags: DataFrame, silver: DataFrame) -> DataFrame:
    """Flagged rows, fraud among them, precision and recall per rule."""
    labelled = flags.join(silver.select("TransactionID", "isFraud"), "TransactionID", "left")
    fraud = F.coalesce(F.col("isFraud"), F.lit(0)) == 1
    aggs = []
    for name in RULE_NAMES:
        aggs += [F.count_if(F.col(name)).alias(f"{name}__flagged"),
                 F.count_if(F.col(name) & fraud).alias(f"{name}__fraud")]
    counts = labelled.agg(*aggs)
    positives = silver.agg(F.count_if(F.col("isFraud") == 1).alias("_pos"))
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"{n}__flagged").alias("flagged"),
                              F.col(f"{n}__fraud").alias("fraud")) for n in RULE_NAMES])
    return (counts.crossJoin(positives).select(F.inline(rows), "_pos")
                  .select("rule", F.col("flagged").cast("bigint"), F.col("fraud").cast("bigint"),
                          F.try_divide(F.col("fraud").cast("double"), F.col("flagged"))
                           .alias("precision"),
                          F.try_divide(F.col("fraud").cast("double"), F.col("_pos"))
                           .alias("recall")))


def ring_report(large: DataFrame, card_graph: DataFrame, bursts: DataFrame,
                silver: DataFrame) -> DataFrame:
    """Per large component: cards, bursting cards, their transactions and fraud share."""
    cards = card_graph.join(large.select("component_id"), "component_id", "left_semi") \
                      .select("card1", "component_id")
    bursting = bursts.select("card1").distinct().withColumn("_bursting", F.lit(1))
    per_card = (silver.groupBy("card1").agg(F.count(F.lit(1)).alias("_n"),
                                            F.count_if(F.col("isFraud") == 1).alias("_f")))
    joined = (cards.join(bursting, "card1", "left").join(per_card, "card1", "left"))
    agg = joined.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count("_bursting").alias("n_bursting_cards"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_txns"),
        F.coalesce(F.sum("_f"), F.lit(0)).alias("_fraud"))
    return (large.select("component_id", "component_size").join(agg, "component_id", "left")
                 .select("component_id", "component_size",
                         F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"),
                         F.coalesce("n_bursting_cards", F.lit(0)).cast("bigint")
                          .alias("n_bursting_cards"),
                         F.coalesce("n_txns", F.lit(0)).cast("bigint").alias("n_txns"),
                         F.try_divide(F.col("_fraud").cast("double"), F.col("n_txns"))
                          .alias("fraud_rate")))
