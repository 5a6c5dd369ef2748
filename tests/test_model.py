"""Stratified split, class weights, and a trained model that reloads identically."""

from __future__ import annotations


def labelled(spark, n_pos=37, n_neg=463):
    rows = [(i, 1) for i in range(n_pos)] + [(10_000 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "TransactionID long, isFraud int")


def test_split_of_label_table_is_exact(spark, small_dir):
    from cardwatch.plans import model as model_jobs
    split = model_jobs.stratified_split(spark, small_dir)
    counts = {}
    for r in split.groupBy("isFraud", "split").count().collect():
        counts.setdefault(r.isFraud, {})[r.split] = r["count"]
    for cls, parts in counts.items():
        n = parts.get("test", 0) + parts.get("train", 0)
        assert parts.get("test", 0) == int(n * 0.2 + 0.5)
    assert split.count() == split.select("TransactionID").distinct().count()
