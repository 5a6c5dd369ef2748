"""Keyed tables that live between runs, as versioned snapshots.

A table is a folder that the caller names. Every version is written whole to
a new place below it. Only then is one row added to the list of versions, in a
single small file, so readers see either the old or the new version and a run
that fails half-way changes nothing. Earlier versions stay readable. One job
may write to a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cardwatch.operators.features import check_keys

INSERT, UPDATE = "insert", "update"


class SnapshotTable:
    """The keyed table in folder ``root``; it may not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> DataFrame | None:
        """Version numbers with the folder that holds each, or None before the first."""
        try:
            return self.spark.read.schema("version long, folder string").parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _latest(self) -> tuple[int, str | None]:
        versions = self.versions()
        row = versions.agg(F.max(F.struct("version", "folder")).alias("v")).first().v if versions is not None else None
        return (row.version, row.folder) if row else (0, None)

    def _stored(self) -> DataFrame | None:
        folder = self._latest()[1]
        return None if folder is None else self.spark.read.parquet(f"{self.root}/{folder}")

    def read(self) -> DataFrame | None:
        """The rows of the latest version."""
        stored = self._stored()
        return None if stored is None else stored.drop("_change")

    def changes(self) -> DataFrame | None:
        """Rows that the latest version inserted or updated, with ``change`` saying which."""
        stored = self._stored()
        return None if stored is None else stored.where("_change is not null").withColumnRenamed("_change", "change")

    def _publish(self, rows: DataFrame) -> None:
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        version = self.spark.createDataFrame([(self._latest()[0] + 1, folder)], "version long, folder string")
        version.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def overwrite(self, rows: DataFrame) -> None:
        """Make ``rows`` the next version, whatever the table held."""
        self._publish(rows.withColumn("_change", F.lit(None).cast("string")))

    def merge(self, updates: DataFrame, keys: list[str], tolerance: float = 1e-6) -> DataFrame:
        """Merge ``updates`` by key into a next version and return what it changed.

        Matching rows are replaced, new keys inserted and none deleted. Doubles
        count as changed when they are more than ``tolerance`` apart, and a
        null differs from any value. Null or repeated keys in ``updates`` raise
        an error before anything is written.
        """
        check_keys(updates, keys)
        current = self.read()
        if current is None:
            self._publish(updates.withColumn("_change", F.lit(INSERT)))
            return self.changes()
        if sorted(current.columns) != sorted(updates.columns):
            raise ValueError(f"the table has columns {current.columns}, the updates {updates.columns}")
        values = [c for c in current.columns if c not in keys]
        changed = F.lit(False)
        for c in values:
            changed = changed | _differs(F.col(f"old.{c}"), F.col(f"new.{c}"), dict(updates.dtypes)[c], tolerance)
        old = current.select(*keys, F.struct(F.lit(True).alias("_there"), *values).alias("old"))
        new = updates.select(*keys, F.struct(F.lit(True).alias("_there"), *values).alias("new"))
        change = (F.when(F.col("old").isNull(), INSERT)
                   .when(F.col("new").isNotNull() & changed, UPDATE))
        merged = old.join(new, keys, "full").select(
            *keys, *(F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in values),
            change.alias("_change"))
        self._publish(merged.select(*current.columns, "_change"))
        return self.changes()


def _differs(a: Column, b: Column, kind: str, tolerance: float) -> Column:
    """Whether two values differ; never null."""
    if kind in ("double", "float"):
        return ~(a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= tolerance, F.lit(False)))
    return ~a.eqNullSafe(b)
