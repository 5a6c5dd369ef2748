"""Exact duplicates against a plain Python version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import exact_duplicates

TEXTS = [None, "", " ", "Ä b", "ä b", "Ä B", "one", "ONE", "one ", "x" * 300_000, "X" * 300_000, "é\x00", "é\x00"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for k, doc_id in enumerate(sorted(ids, key=lambda i: (i is not None, i or 0))):
            out[doc_id, keep, len(ids), k == len(ids) - 1, digest] += 1
    return out


@pytest.mark.parametrize("counters", [None, 1, 3])
def test_matches_plain_python(spark, counters):
    # A third of the rows hold one text; ids repeat and some are missing.
    rows = [(i % 61 if i % 50 else None, TEXTS[i % len(TEXTS)] if i % 3 else "hot Text") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1)).repartition(5)
    got = exact_duplicates.exact_duplicates(docs, counters)
    assert Counter(tuple(r) for r in got.collect()) == expected(rows)
    kept = exact_duplicates.drop_exact_duplicates(docs, counters)
    assert kept.columns == docs.columns
    assert sorted(lowered(r.text) for r in kept.collect()) == sorted({lowered(t) for _, t in rows})


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.exact_duplicates(docs).collect() == []
    assert exact_duplicates.drop_exact_duplicates(docs).collect() == []


def test_trimmed_counts_keep_every_frequent_key():
    counts, rows = Counter(), 0
    for block in range(50):
        keys = ["hot"] * 3 + [f"{block}-{k}" for k in range(7)]
        counts = exact_duplicates.trimmed(counts + Counter(keys), 4)
        rows += len(keys)
        assert len(counts) <= 4
    assert 150 - rows / 5 <= counts["hot"] <= 150
