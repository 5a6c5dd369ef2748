"""Per-card spending statistics, all-time and leak-free rolling forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.stats import MONEY_DECIMAL, exact_mean
from cardwatch.operators.timewindows import prefix_aggregates, window_sum

BEHAVIOR_COLUMNS = ["txn_count", "avg_amt", "stddev_amt"]


def card_behavior(silver: DataFrame, card: str = "card1",
                  amount: str = "TransactionAmt") -> DataFrame:
    """Per card over all rows: count, mean amount and sample standard deviation.

    A grouped aggregate with map-side partial aggregation, so a card holding
    a large share of the rows is combined before the shuffle. A card with one
    row has a null deviation.
    """
    return silver.groupBy(card).agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_mean(amount).alias("avg_amt"),
        F.stddev_samp(amount).alias("stddev_amt"),
    )


def enrich_transactions(silver: DataFrame, behavior: DataFrame,
                        card: str = "card1") -> DataFrame:
    """Attach the card statistics to every transaction (left join on the card).

    The statistics side has one row per card; adaptive execution broadcasts
    it when it proves small and splits the hot card's partition otherwise.
    """
    joined = silver.join(behavior.select(card, *BEHAVIOR_COLUMNS), card, "left")
    return joined.select(*silver.columns, *BEHAVIOR_COLUMNS)


def _deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample deviation from a count and exact sums of whole millionths and of their squares.

    The difference of the two large terms is taken in exact decimals, so equal
    amounts give exactly zero; only sums beyond 38 digits fall back to doubles.
    """
    exact = F.try_subtract(F.try_multiply(squares, n.cast("decimal(12,0)")), F.try_multiply(total, total)).cast("double")
    t = total.cast("double")
    spread = F.greatest(F.coalesce(exact, squares.cast("double") * n - t * t), F.lit(0.0))
    return F.when(n > 1, F.sqrt(spread / (n.cast("double") * (n - 1))) / 1e6)


def rolling_card_behavior(silver: DataFrame, seconds: int | None = None,
                          card: str = "card1", time_col: str = "TransactionDT",
                          amount: str = "TransactionAmt",
                          bucket_seconds: int | None = None) -> DataFrame:
    """Statistics of each transaction's earlier rows on the same card.

    Earlier means a strictly smaller time; with ``seconds`` only rows at most
    that many seconds earlier count. Sums are exact decimals, so the result
    does not depend on how rows are split into buckets or partitions.
    """
    x = F.col(amount).cast(MONEY_DECIMAL)
    units = (F.col(amount).cast("decimal(20,6)") * 1_000_000).cast("decimal(20,0)")
    sums = {"_n": F.lit(1).cast("bigint"), "_s1": x, "_u1": units, "_u2": (units * units).cast("decimal(38,0)")}
    rows = silver.select("TransactionID", card, time_col, amount)
    if seconds is None:
        stats = prefix_aggregates(rows, [card], time_col, {k: (v, "sum") for k, v in sums.items()},
                                  bucket_seconds=bucket_seconds)
    else:
        stats = window_sum(rows, [card], time_col, int(seconds), 1, sums, bucket_seconds=bucket_seconds)
    n = F.col("_n")
    return stats.select(
        "TransactionID",
        n.cast("bigint").alias("prior_txn_count"),
        F.when(n > 0, F.col("_s1").cast("double") / n.cast("double")).alias("prior_avg_amt"),
        _deviation(n, F.col("_u1"), F.col("_u2")).alias("prior_stddev_amt"),
    )
