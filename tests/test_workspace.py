"""Derived tables follow the files they come from."""

from __future__ import annotations

from cardwatch.plans.workspace import Workspace
from cardwatch.session import data_path


def test_new_rows_show_in_the_same_session(spark, small_dir, tmp_path):
    rows = spark.read.parquet(data_path(small_dir, "txn_landing")).dropDuplicates(["TransactionID"])
    rows = rows.where("TransactionID is not null").orderBy("TransactionID").limit(30)
    target = data_path(str(tmp_path), "txn_landing")
    rows.limit(20).write.parquet(target)
    first = Workspace.of(spark, str(tmp_path))
    assert first.deduplicated().count() == 20
    assert Workspace.of(spark, str(tmp_path)) is first
    rows.write.mode("append").parquet(target)
    assert Workspace.of(spark, str(tmp_path)).deduplicated().count() == 30


def test_features_and_labels_do_not_write_whole_transactions_again(spark, small_dir, monkeypatch):
    written = []

    def noted(ws, name, build, memo=Workspace.memo):
        written.append(name)
        return memo(ws, name, build)

    monkeypatch.setattr(Workspace, "memo", noted)
    ws = Workspace(spark, small_dir)
    assert ws.features().count() == ws.labels().count() == ws.enriched().count()
    assert written.index("features") < written.index("labels") < written.index("enriched")
