"""Tasks read bounded shares of their tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwatch.session import apply_job_conf


def test_large_file_is_dealt_to_several_tasks(spark, tmp_path):
    path = str(tmp_path / "numbers")
    # Random numbers do not compress: 24 MB in one file.
    spark.range(0, 3_000_000, 1, 1).select(F.rand(1).alias("x")).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        apply_job_conf(spark)
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_join_with_small_shares_sorts_neither_side(spark):
    apply_job_conf(spark)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(20_000).select((F.col("id") % 1000).alias("card1"), "id")
        statistics = rows.groupBy("card1").count()
        joined = rows.join(statistics, "card1", "left")
        assert {r["count"] for r in joined.collect()} == {20}
        # The plan as it was run comes before the one first made.
        run = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ShuffledHashJoin" in run and "SortMergeJoin" not in run
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
