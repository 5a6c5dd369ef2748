"""Chunking, index changes, embeddings and nearest-neighbour search."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from cardwatch.plans import retrieval as job
from cardwatch.sources.snapshots import SnapshotTable


def test_a_kept_index_embeds_only_changed_documents(spark, tmp_path):
    embedded = spark.sparkContext.accumulator(0)

    def encoder(texts):
        embedded.add(len(texts))
        return texts.map(lambda t: [float(len(t)), 1.0])

    def sync(**bodies):
        """Documents embedded by this run, and the index afterwards."""
        before = embedded.value
        corpus = spark.createDataFrame(list(bodies.items()), "doc_name string, chunk_text string")
        index = job.sync_policy_index(SnapshotTable(spark, str(tmp_path / "index")), corpus, encoder)
        return embedded.value - before, {r.doc_name: r.chunk_text for r in index.collect()}
    assert sync(a="one", b="two", c="three", d="") == (3, {"a": "one", "b": "two", "c": "three"})
    assert sync(a="one", b="two", c="three", d="") == (0, {"a": "one", "b": "two", "c": "three"})
    assert sync(a="one", b="new", e="four") == (2, {"a": "one", "b": "new", "e": "four"})
