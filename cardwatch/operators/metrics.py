"""Exact ranking metrics and latency percentiles without a single-task sort.

A global running total over sorted values would need an unpartitioned
window, which moves every row to one task. :func:`running_totals` instead
range-partitions the (already aggregated) distinct values, totals each
partition, offsets every partition by the totals of the partitions before it
(a table with one row per partition) and finishes with a running total
inside each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize


def running_totals(df: DataFrame, order_col: str, cols: list[str],
                   descending: bool = False, partitions: int | None = None,
                   by: list[str] | None = None) -> DataFrame:
    """Add ``<col>_before`` (strictly earlier rows) and ``<col>_upto`` (inclusive).

    ``order_col`` must be unique within each ``by`` group (aggregate to
    distinct values first). Totals restart for every ``by`` group.
    """
    spark = df.sparkSession
    by = list(by or [])
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.desc(order_col) if descending else F.asc(order_col)
    # Checkpointed so the sampled range bounds are fixed for both uses below.
    parted = (df.repartitionByRange(n, *[F.asc(b) for b in by], key)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    totals = parted.groupBy(*by, "_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    # One row per partition and group: small, so an ordered window is cheap.
    w_parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_part", *[F.coalesce(F.sum(f"_t_{c}").over(w_parts), F.lit(0))
                                            .alias(f"_o_{c}") for c in cols])
    w_in = Window.partitionBy(*by, "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = parted.join(F.broadcast(offsets), [*by, "_part"])
    for c in cols:
        upto = F.col(f"_o_{c}") + F.sum(c).over(w_in)
        out = out.withColumn(f"{c}_upto", upto).withColumn(f"{c}_before", upto - F.col(c))
    return out.drop("_part", *[f"_o_{c}" for c in cols])


def _class_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return (scored.groupBy(F.col(score).alias("_score"))
                  .agg(F.count_if(F.col(label) == 1).alias("pos"),
                       F.count_if(F.col(label) != 1).alias("neg")))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "isFraud") -> DataFrame:
    """Area under the ROC curve; equal scores count one half.

    AUC = sum over scores of pos(s) * (neg below s + neg(s) / 2) / (P * N),
    with exact integer sums. Null when a class is empty.
    """
    scored = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = running_totals(_class_counts(scored, score, label), "_score", ["neg"])
    pairs = (F.col("pos").cast("decimal(38,0)")
             * (F.col("neg_before") * 2 + F.col("neg")).cast("decimal(38,0)"))
    agg = counts.agg(F.sum(pairs).alias("_twice"), F.sum("pos").alias("n_pos"),
                     F.sum("neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_twice").cast("double")
                 / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * 2.0))
    return agg.select(auc.alias("auc"), F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"))


def average_precision(scored: DataFrame, score: str = "score",
                      label: str = "isFraud") -> DataFrame:
    """Sum over distinct thresholds (descending) of recall gained times precision.

    This is the step-wise definition, not the trapezoid area under the
    precision-recall curve.
    """
    scored = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = running_totals(_class_counts(scored, score, label), "_score", ["pos", "neg"],
                            descending=True)
    gain = F.col("pos").cast("double") * F.col("pos_upto").cast("double") / (
        F.col("pos_upto") + F.col("neg_upto")).cast("double")
    agg = counts.agg(F.sum(gain).alias("_s"), F.sum("pos").alias("n_pos"))
    return agg.select(F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos").cast("double"))
                       .alias("average_precision"),
                      F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"))


def _position(n, which: str):
    if which == "p50":
        return F.floor(n / 2).cast("bigint")
    return F.greatest(F.floor(n * F.lit(0.99)).cast("bigint") - 1, F.lit(0).cast("bigint"))


def latency_summary(requests: DataFrame, value: str = "latency_ms",
                    by: list[str] | None = None) -> DataFrame:
    """Count, mean, median and 99th percentile by sorted position (no interpolation).

    p50 is the value at zero-based position floor(n/2), p99 at
    floor(0.99 n) - 1 (position 0 when that is negative). With ``by`` the
    summary is computed per group. Values are counted per distinct value and
    positioned with distributed running totals, never sorted in one task.
    """
    by = list(by or [])
    vals = requests.where(F.col(value).isNotNull())
    counts = vals.groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, "_v", ["c"], by=by)
    tot = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_ms"))
    pos = tot.select(*by, "n", "mean_ms", _position(F.col("n"), "p50").alias("_p50"),
                     _position(F.col("n"), "p99").alias("_p99"))
    hit = lambda p: (F.col("c_before") <= F.col(p)) & (F.col(p) < F.col("c_upto"))
    joined = cum.crossJoin(F.broadcast(pos)) if not by else cum.join(pos, by)
    picked = joined.groupBy(*by).agg(
        F.max(F.when(hit("_p50"), F.col("_v"))).alias("p50_ms"),
        F.max(F.when(hit("_p99"), F.col("_v"))).alias("p99_ms"))
    out = pos.crossJoin(picked) if not by else pos.join(picked, by)
    return out.select(*by, F.col("n").cast("bigint"), "mean_ms", "p50_ms", "p99_ms")


def approx_latency_percentiles(requests: DataFrame, by: str = "endpoint_version",
                               value: str = "latency_ms", accuracy: int = 100_000) -> DataFrame:
    """Median and 99th percentile per group from a mergeable quantile sketch.

    The sketch answers a fixed grid of a thousand quantiles, of which the one
    at the wanted position is taken, whatever the group's size.
    """
    grid = [i / 1000 for i in range(1, 1001)]
    sketch = requests.where(F.col(value).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_ms"),
        F.percentile_approx(value, grid, accuracy).alias("_q"))

    def at(which: str):
        place = F.floor((_position(F.col("n"), which) + 1) * 1000 / F.col("n"))
        return F.element_at("_q", F.greatest(place, F.lit(1)).cast("int"))
    return sketch.select(by, F.col("n").cast("bigint"), "mean_ms", at("p50").alias("p50_ms"),
                         at("p99").alias("p99_ms"))


def median_floor(df: DataFrame, value: str) -> DataFrame:
    """One row ``median``: the middle of a long column, or the floored mean of the middle two.

    Counts per distinct value and finds the middle with distributed running
    totals, so no task sees all values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("_n"))
    placed = running_totals(counts, "_v", ["c"]).crossJoin(F.broadcast(total))

    def holds(position):
        return (F.col("c_before") <= position) & (position < F.col("c_upto"))
    low, high = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    return placed.agg(F.max(F.when(holds(low), F.col("_v"))).alias("_a"),
                      F.max(F.when(holds(high), F.col("_v"))).alias("_b")).select(
        (F.col("_a") + F.floor((F.col("_b") - F.col("_a")) / 2)).cast("bigint").alias("median"))


def input_drift(requests: DataFrame, baseline: DataFrame, features: list[str], by: str = "month") -> DataFrame:
    """How far the values of each group of requests have moved from the baseline, per feature.

    ``requests`` has a column ``by`` and the features, whose values all occur in
    ``baseline`` as well. ``drift`` is the largest difference between the two
    cumulative distributions of the values, rounded to 6 decimals; null without
    values on either side. A group's distribution only steps at its own values,
    so the difference is largest at one of them or just before it.
    """
    def values(rows: DataFrame, *keep: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value"))
                          for f in features))
        return rows.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.*")

    def shares(counts: DataFrame, group: list[str], name: str) -> DataFrame:
        total = counts.groupBy(*group).agg(F.sum("n").alias("_all"))
        return running_totals(counts, "value", ["n"], by=group).join(total, group).select(
            *group, "value", (F.col("n_upto") / F.col("_all")).alias(f"{name}_upto"),
            (F.col("n_before") / F.col("_all")).alias(f"{name}_before"))

    count = F.count(F.lit(1)).alias("n")
    asked = materialize(values(requests, by).groupBy(by, "feature", "value").agg(count), "requested_values")
    known = values(baseline).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(count)
    own = shares(asked.where(F.col("value").isNotNull()), [by, "feature"], "own")
    apart = own.join(shares(known, ["feature"], "base"), ["feature", "value"]).groupBy(by, "feature").agg(
        F.max(F.greatest(F.abs(F.col("own_upto") - F.col("base_upto")),
                         F.abs(F.col("own_before") - F.col("base_before")))).alias("drift"))
    sizes = asked.groupBy(by, "feature").agg(F.sum("n").alias("n_requests"),
                                             F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_nulls"))
    return sizes.join(apart, [by, "feature"], "left").select(
        by, "feature", "n_requests", (F.col("_nulls") / F.col("n_requests")).alias("null_share"), "drift")
