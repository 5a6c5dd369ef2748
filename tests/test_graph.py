"""Connected components against a local union-find, on hand-built and random graphs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.operators import graph


def union_find_labels(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def symmetric(spark, pairs):
    rows = [(a, b) for a, b in pairs] + [(b, a) for a, b in pairs]
    return spark.createDataFrame(rows, "src string, dst string").distinct()


def test_long_chain_converges_and_twelve_rounds_do_not(spark):
    chain = [(f"addr_{i:03d}", f"card_{i:03d}") for i in range(20)]
    chain += [(f"card_{i:03d}", f"addr_{i + 1:03d}") for i in range(20)]
    edges = symmetric(spark, chain)
    converged = {r.id: r.component_id for r in graph.connected_components(edges).collect()}
    assert set(converged.values()) == {"addr_000"}
    fixed = graph.propagate_rounds(edges, 12).collect()
    assert len({r.label for r in fixed}) > 1
    trace = graph.convergence_trace(edges, 12).orderBy("round").collect()
    labels = [r.distinct_labels for r in trace]
    assert labels == sorted(labels, reverse=True)


def test_rounds_send_only_changed_labels_until_nothing_changes(spark, monkeypatch):
    edges = symmetric(spark, [("addr_1", "card_1"), ("addr_2", "card_1"), ("addr_2", "card_2"), ("addr_3", "card_3")])
    one_round, sent = graph.propagate_labels, []

    def counted(edges, labels, news=None):
        everything = one_round(edges, labels)
        sent.append((labels if news is None else news).count())
        result = one_round(edges, labels, news)
        assert sorted(result.collect()) == sorted(everything.collect())
        return result

    monkeypatch.setattr(graph, "propagate_labels", counted)
    trace = [(r.distinct_labels, r.changed_vertices) for r in graph.convergence_trace(edges, 12).orderBy("round").collect()]
    # addr_1 reaches card_1, addr_2 and card_2 in one round each.
    assert trace == [(3, 3), (3, 1), (2, 1)] + [(2, 0)] * 9
    assert sent == [6, 3, 1, 1]


def test_labels_compare_by_code_point(spark):
    edges = symmetric(spark, [("addr_99", "card_1"), ("addr_100", "card_1"),
                              ("email_a", "card_2"), ("addr_99", "card_2")])
    out = {r.id: r.component_id for r in graph.connected_components(edges).collect()}
    assert set(out.values()) == {"addr_100"}


def test_edges_from_rows_with_nulls_and_empty_domain(spark):
    # Made-up transactions for the test: a null address, a null domain, an empty domain.
    rows = [(1, 10, "a.example"), (1, 10, "a.example"), (2, None, ""), (3, None, None),
            (4, 11, None)]
    silver = spark.createDataFrame(rows, "card1 long, addr1 long, P_emaildomain string")
    edges = {(r.src, r.dst) for r in graph.card_entity_edges(silver).collect()}
    assert ("card_1", "addr_10") in edges and ("addr_10", "card_1") in edges
    assert ("card_2", "email_") in edges
    assert not any("card_3" in e for e in edges)
    assert len(edges) == 8


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=40))
def test_components_equal_union_find(spark, pairs):
    named = [(f"card_{a}", f"addr_{b}") for a, b in pairs]
    expected = union_find_labels(named)
    got = {r.id: r.component_id for r in
           graph.connected_components(symmetric(spark, named)).collect()}
    assert got == expected


def test_components_do_not_depend_on_partitioning(spark):
    pairs = [(f"card_{i}", f"addr_{i % 7}") for i in range(60)]
    edges = symmetric(spark, pairs)
    a = sorted(graph.connected_components(edges.repartition(1)).collect())
    b = sorted(graph.connected_components(edges.repartition(13, "dst")).collect())
    assert a == b


def test_large_components_uses_interpolated_cutoff(spark):
    rows = [(i, f"c{i}", s) for i, s in enumerate([1, 2, 2, 3, 50])]
    cg = spark.createDataFrame(rows, "card1 long, component_id string, component_size long")
    out = graph.large_components(cg).collect()
    # 0.95 * 4 = 3.8 -> 3 + 0.8 * (50 - 3) = 40.6
    assert [(r.component_id, r.component_size) for r in out] == [("c4", 50)]
    assert abs(out[0].cutoff - 40.6) < 1e-9
    same = spark.createDataFrame([(1, "a", 4), (2, "b", 4)],
                                 "card1 long, component_id string, component_size long")
    assert graph.large_components(same).count() == 0


def test_top_components_breaks_ties_by_id(spark):
    rows = [(1, "b", 5), (2, "a", 5), (3, "c", 9), (4, "a", 5)]
    cg = spark.createDataFrame(rows, "card1 long, component_id string, component_size long")
    out = [(r.rank, r.component_id) for r in graph.top_components(cg, k=2).collect()]
    assert out == [(1, "c"), (2, "a")]
