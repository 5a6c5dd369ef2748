"""Time-range aggregates that stay linear and balanced when one key is hot.

A ``Window.partitionBy(card)`` sends every row of a card to one task, and
Spark re-aggregates a sliding range frame over all its rows for every row,
which is quadratic in the rows per frame. A corporate card holding a third of
the feed would stall such a stage. Every look-back aggregate here is built
from running totals instead:

* :func:`prefix_aggregates` gives, per row, a sum or maximum over all earlier
  rows of its key. Each key's timeline is cut into buckets of time: per-bucket
  totals are combined with a running total over the key's buckets (one row
  per key and bucket), then with a running total inside the row's bucket. A
  running total costs one pass, so a bucket of any size is linear work.
* :func:`range_sum` gives sums over ``[t - lower, t - upper]``: every row
  adds its value where the frame starts covering it and subtracts it where
  the frame stops, and a prefix sum of those events at each row's time is
  the frame's total.
* :func:`range_distinct_count` counts distinct values in ``[t - lower, t]``:
  each occurrence of a value counts from its own time until the next
  occurrence of the same value (found by a prefix maximum over reversed
  time) or the end of its window, whichever comes first.

Sliding range frames are cheaper in constant factors, and linear as long as
a frame holds few rows. :func:`frame_is_sparse` measures the densest frame
with one grouped count; the rules use :func:`bucketed_frame` (sliding frames
on time buckets, with a halo of boundary rows copied into the next bucket)
when frames are sparse and the running-total forms otherwise.

Times are integer seconds. Rows at the same time are never earlier than each
other; frames state whether peers are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400

# Most rows one key may hold in one frame length before sliding frames give
# way to running totals (sliding frames re-aggregate the frame per row).
SPARSE_FRAME_ROWS = 2_000


def frame_is_sparse(df: DataFrame, keys: list[str], time_col: str, length: int,
                    limit: int = SPARSE_FRAME_ROWS) -> bool:
    """True when no key holds more than ``limit`` rows in any aligned span of ``length`` seconds.

    Any frame of that length overlaps at most two aligned spans, so sliding
    frames then cost at most ``2 * limit`` rows per row. One partial-aggregated
    count, reduced to a single number.
    """
    span = F.floor(F.col(time_col) / F.lit(max(int(length), 1)))
    densest = (df.groupBy(*keys, span.alias("_span")).agg(F.count(F.lit(1)).alias("_n"))
                 .agg(F.max("_n").alias("m")).first()["m"])
    return densest is None or densest <= limit


def bucketed_frame(df: DataFrame, time_col: str, lookback: int,
                   bucket_seconds: int | None = None) -> DataFrame:
    """Add ``_bucket`` and ``_halo``; halo rows are copies that only give context.

    Use ``Window.partitionBy(*keys, "_bucket").orderBy(time_col)`` with a
    range frame reaching back at most ``lookback`` seconds, then drop rows
    where ``_halo`` is true. Each row is copied at most once, since a bucket
    is at least as wide as the frame.
    """
    width = max(int(bucket_seconds or DEFAULT_BUCKET_SECONDS), int(lookback), 1)
    t = F.col(time_col)
    home = F.floor(t / F.lit(width)).cast("bigint")
    copies = F.array(
        F.struct(home.alias("b"), F.lit(False).alias("h")),
        F.when(t >= (home + 1) * width - lookback,
               F.struct((home + 1).alias("b"), F.lit(True).alias("h"))))
    return (df.withColumn("_copy", F.explode(copies))
              .where(F.col("_copy").isNotNull())
              .withColumn("_bucket", F.col("_copy.b"))
              .withColumn("_halo", F.col("_copy.h"))
              .drop("_copy"))


def sliding_sum(df: DataFrame, keys: list[str], time_col: str, lower: int, upper: int,
                values: dict[str, Column]) -> DataFrame:
    """Same result as :func:`range_sum`, with sliding frames on halo buckets."""
    framed = bucketed_frame(df, time_col, lower)
    w = Window.partitionBy(*keys, "_bucket").orderBy(time_col).rangeBetween(-lower, -upper)
    out = framed
    for name, v in values.items():
        out = out.withColumn(name, F.coalesce(F.sum(v).over(w), F.lit(0)))
    return out.where(~F.col("_halo")).drop("_bucket", "_halo")


def sliding_distinct_count(df: DataFrame, keys: list[str], time_col: str, value: str,
                           lower: int, out: str, row_key: str) -> DataFrame:
    """Same result as :func:`range_distinct_count`, with sliding frames on halo buckets."""
    framed = bucketed_frame(df.select(*keys, time_col, value, row_key), time_col, lower)
    w = Window.partitionBy(*keys, "_bucket").orderBy(time_col).rangeBetween(-lower, 0)
    return (framed.withColumn(out, F.size(F.collect_set(value).over(w)).cast("bigint"))
                  .where(~F.col("_halo")).select(row_key, out))


def window_sum(df: DataFrame, keys: list[str], time_col: str, lower: int, upper: int,
               values: dict[str, Column], bucket_seconds: int | None = None) -> DataFrame:
    """Sums over [t - lower, t - upper] per key, choosing the cheaper exact method."""
    if frame_is_sparse(df, keys, time_col, lower):
        return sliding_sum(df, keys, time_col, lower, upper, values)
    return range_sum(df, keys, time_col, lower, upper, values, bucket_seconds)


def window_distinct_count(df: DataFrame, keys: list[str], time_col: str, value: str,
                          lower: int, out: str, row_key: str) -> DataFrame:
    """Distinct values in [t - lower, t] per key, choosing the cheaper exact method."""
    if frame_is_sparse(df, keys, time_col, lower):
        return sliding_distinct_count(df, keys, time_col, value, lower, out, row_key)
    return range_distinct_count(df, keys, time_col, value, lower, out, row_key)


def prefix_aggregates(df: DataFrame, keys: list[str], time_col: str,
                      values: dict[str, tuple[Column, str]],
                      bucket_seconds: int | None = None,
                      include_peers: bool = False) -> DataFrame:
    """Add, per row, aggregates over the key's rows at earlier times.

    ``values`` maps an output name to ``(expression, combine)`` where combine
    is ``"sum"`` or ``"max"``. Sums start at 0 and maxima at null when no
    earlier row exists. With ``include_peers`` rows at the same time count
    too (the row itself included).
    """
    width = int(bucket_seconds or DEFAULT_BUCKET_SECONDS)
    combine = {"sum": F.sum, "max": F.max}
    base = df.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(width)).cast("bigint"))
    for name, (expr, _) in values.items():
        base = base.withColumn(f"_v_{name}", expr)

    totals = base.groupBy(*keys, "_bucket").agg(
        *[combine[how](f"_v_{name}").alias(f"_t_{name}") for name, (_, how) in values.items()])
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        *[combine[how](f"_t_{name}").over(earlier_buckets).alias(f"_o_{name}")
          for name, (_, how) in values.items()])

    upper = Window.currentRow if include_peers else -1
    inside = Window.partitionBy(*keys, "_bucket").orderBy(time_col).rangeBetween(
        Window.unboundedPreceding, upper)
    with_inside = base
    for name, (_, how) in values.items():
        with_inside = with_inside.withColumn(f"_i_{name}", combine[how](f"_v_{name}").over(inside))

    joined = with_inside.join(offsets, [*keys, "_bucket"], "left")
    out = joined
    for name, (_, how) in values.items():
        o, i = F.col(f"_o_{name}"), F.col(f"_i_{name}")
        if how == "sum":
            merged = F.coalesce(o, F.lit(0)) + F.coalesce(i, F.lit(0))
        else:
            merged = F.greatest(o, i)
        out = out.withColumn(name, merged)
    drop = ["_bucket"] + [f"_{p}_{n}" for n in values for p in ("v", "i", "o")]
    return out.drop(*drop)


def _zero_like(expr: Column) -> Column:
    return (expr - expr)


def range_sum(df: DataFrame, keys: list[str], time_col: str, lower: int, upper: int,
              values: dict[str, Column], bucket_seconds: int | None = None) -> DataFrame:
    """Add, per row, sums of ``values`` over rows of its key with time in [t - lower, t - upper].

    ``lower >= upper >= 0``; ``upper = 0`` includes rows at the same instant
    (the row itself), ``upper = 1`` only strictly earlier rows.
    """
    t = F.col(time_col)
    cols = df.columns
    query = df.select(*cols, F.lit(True).alias("_q"),
                      *[_zero_like(v).alias(f"_d_{n}") for n, v in values.items()])
    empty = {c: F.lit(None).cast(dict(df.dtypes)[c]) for c in cols if c not in keys and c != time_col}

    def events(shift: int, sign: int) -> DataFrame:
        return df.select(*[F.col(c) if c in keys else
                           ((t + F.lit(shift)).alias(c) if c == time_col else empty[c].alias(c))
                           for c in cols],
                         F.lit(False).alias("_q"),
                         *[(v * F.lit(sign)).alias(f"_d_{n}") for n, v in values.items()])

    stream = query.unionByName(events(upper, 1)).unionByName(events(lower + 1, -1))
    summed = prefix_aggregates(stream, keys, time_col,
                               {n: (F.col(f"_d_{n}"), "sum") for n in values},
                               bucket_seconds=bucket_seconds, include_peers=True)
    return summed.where(F.col("_q")).drop("_q", *[f"_d_{n}" for n in values])


def range_distinct_count(df: DataFrame, keys: list[str], time_col: str, value: str,
                         lower: int, out: str, row_key: str,
                         bucket_seconds: int | None = None) -> DataFrame:
    """``row_key, out``: distinct non-null ``value`` among the key's rows in [t - lower, t]."""
    occ = (df.where(F.col(value).isNotNull())
             .select(*keys, F.col(value).alias("_val"), F.col(time_col).alias("_s")).distinct())
    # Next occurrence of the same value: the largest negated time among rows
    # that come strictly earlier in reversed time.
    nxt = prefix_aggregates(occ.withColumn("_neg", -F.col("_s")), [*keys, "_val"], "_neg",
                            {"_next_neg": (F.col("_neg"), "max")},
                            bucket_seconds=bucket_seconds)
    ends = nxt.select(*keys, "_s", F.least(F.coalesce(-F.col("_next_neg"), F.col("_s") + lower + 1),
                                           F.col("_s") + lower + 1).alias("_e"))
    query = df.select(*keys, F.col(time_col).alias("_t"), F.col(row_key), F.lit(True).alias("_q"),
                      F.lit(0).cast("bigint").alias("_d"))
    key_type = dict(df.dtypes)[row_key]
    plus = ends.select(*keys, F.col("_s").alias("_t"), F.lit(None).cast(key_type).alias(row_key),
                       F.lit(False).alias("_q"), F.lit(1).cast("bigint").alias("_d"))
    minus = ends.select(*keys, F.col("_e").alias("_t"), F.lit(None).cast(key_type).alias(row_key),
                        F.lit(False).alias("_q"), F.lit(-1).cast("bigint").alias("_d"))
    counted = prefix_aggregates(query.unionByName(plus).unionByName(minus), keys, "_t",
                                {out: (F.col("_d"), "sum")}, bucket_seconds=bucket_seconds,
                                include_peers=True)
    return counted.where(F.col("_q")).select(row_key, F.col(out).cast("bigint").alias(out))
