"""Keyed tables that live between runs, on small rows and on a data folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.features import KeyViolation
from cardwatch.plans import features
from cardwatch.sources.snapshots import SnapshotTable
from tests.conftest import rows_of


def rows(spark, values):
    return spark.createDataFrame(values, "id long, amount double, card long")


def test_merging_reports_inserts_and_updates(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    first = table.merge(rows(spark, [(1, 1.0, 5), (2, None, 5), (3, 3.0, None), (4, 4.0, 5)]), ["id"])
    assert {(r.id, r.change) for r in first.collect()} == {(i, "insert") for i in (1, 2, 3, 4)}
    # Within the tolerance, null to value, null kept, missing, and new.
    updates = rows(spark, [(1, 1.0 + 1e-9, 5), (2, 2.0, 5), (3, 3.0, None), (5, 5.0, 6)])
    assert sorted(table.merge(updates, ["id"]).select("id", "change").collect()) == [(2, "update"), (5, "insert")]
    assert [(r.id, round(r.amount, 6)) for r in table.read().orderBy("id").collect()] == [
        (1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, 5.0)]
    assert table.merge(updates, ["id"]).isEmpty()
    assert table.versions().count() == 3


def test_a_refused_or_failed_merge_leaves_the_table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.merge(rows(spark, [(1, 1.0, 5)]), ["id"])
    for bad in ([(2, 1.0, 1), (2, 2.0, 1)], [(None, 1.0, 1)]):
        with pytest.raises(KeyViolation):
            table.merge(rows(spark, bad), ["id"])
    failing = rows(spark, [(7, 1.0, 1)]).withColumn("amount", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        table.merge(failing, ["id"])
    assert table.read().collect() == [(1, 1.0, 5)]


def test_feature_store_keeps_its_table_between_runs(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    changes = features.refresh_feature_store(spark, small_dir, store)
    kinds = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}
    assert set(kinds) == {"insert", "update"}
    table = SnapshotTable(spark, f"{store}/features")
    first = spark.read.parquet(f"{store}/features/" + table.versions().where("version = 1").first().folder)
    now = features.build_feature_tables(spark, small_dir)
    assert rows_of(table.read().select(*now.columns)) == rows_of(now)
    assert kinds["insert"] == now.join(first, "TransactionID", "left_anti").count()
    assert features.refresh_feature_store(spark, small_dir, store).isEmpty()
    assert SnapshotTable(spark, f"{store}/labels").read().count() == now.count()
