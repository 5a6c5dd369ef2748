"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("postings,step", [(2_000_000, 64), (300, 1)])
def test_matches_scoring_every_document(spark, monkeypatch, postings, step):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", step)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(3000)] + ["É", "漢字", "Ärger-7"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(400)]
    texts += ["w1 W1, w2."] * 70 + [None, "", "-- _", "漢字" * 3, "w3 " * 20_000]
    docs = list(enumerate(texts))
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)] + [(90, None), (91, "!"), (92, "nowhere"), (93, "W1")]
    got = lexical_search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                                       spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(docs, items, 20))


def test_reading_stops_before_the_end_of_long_lists(monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 4)
    rows, impact = np.repeat(np.arange(1000), 2), np.arange(2000, 0, -1)
    lists = lexical_search.ImpactLists(rows, np.tile([0, 1], 1000), impact, 2)
    scored = []
    monkeypatch.setattr(lexical_search, "_merged", lambda top, scores, ids, k, merge=lexical_search._merged: (
        scored.append(len(ids)), merge(top, scores, ids, k))[1])
    scores, ids = lists.best(np.array([0, 1]), np.arange(1000), 3, (np.zeros(0, int), np.zeros(0, int)))
    assert ids.tolist() == [0, 1, 2] and scores.tolist() == [3999, 3995, 3991]
    assert sum(scored) < 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.ranked_search(docs, items).collect() == []
    assert lexical_search.ranked_search(docs, items.where("false")).collect() == []
