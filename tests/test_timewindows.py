"""Sliding-frame and running-total forms of the look-back aggregates agree."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.operators import timewindows as tw

ROWS = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 400), st.sampled_from(["a", "b", "c", None])),
                min_size=1, max_size=60)


def frame(spark, rows):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "rid long, k long, t long, v string")


@settings(max_examples=6, deadline=None)
@given(ROWS)
def test_sums_agree(spark, rows):
    df = frame(spark, rows)
    vals = {"n": F.lit(1).cast("bigint")}
    for upper in (0, 1):
        a = tw.sliding_sum(df, ["k"], "t", 50, upper, vals).select("rid", "n").collect()
        b = tw.range_sum(df, ["k"], "t", 50, upper, vals, bucket_seconds=60).select("rid", "n").collect()
        assert sorted(a) == sorted(b)
        brute = {i: sum(1 for (k2, t2, _) in rows if k2 == k and t - 50 <= t2 <= t - upper)
                 for i, (k, t, _) in enumerate(rows)}
        assert dict((r.rid, r.n) for r in a) == brute


@settings(max_examples=6, deadline=None)
@given(ROWS)
def test_distinct_counts_agree(spark, rows):
    df = frame(spark, rows)
    a = tw.sliding_distinct_count(df, ["k"], "t", "v", 50, "d", "rid").collect()
    b = tw.range_distinct_count(df, ["k"], "t", "v", 50, "d", "rid", bucket_seconds=60).collect()
    brute = {i: len({v2 for (k2, t2, v2) in rows if k2 == k and t - 50 <= t2 <= t and v2 is not None})
             for i, (k, t, _) in enumerate(rows)}
    assert dict((r.rid, r.d) for r in a) == brute
    assert dict((r.rid, r.d) for r in b) == brute


def test_density_check(spark):
    dense = spark.createDataFrame([(1, i) for i in range(50)], "k long, t long")
    assert not tw.frame_is_sparse(dense, ["k"], "t", 600, limit=10)
    assert tw.frame_is_sparse(dense, ["k"], "t", 600, limit=100)
