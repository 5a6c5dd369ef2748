"""Card-entity graph: edges, connected components and ring statistics.

Vertices are strings: ``card_<card1>``, ``addr_<addr1>`` and
``email_<P_emaildomain>``. Labels compare as strings by code point, so a
component is named by its least vertex id.

Two labelling procedures are offered:

* :func:`propagate_rounds` runs a fixed number of synchronous minimum-label
  rounds (the scheduled enrichment job runs twelve). Each round is one join
  of the edges with the labels that the last round changed and one grouped
  minimum; once nothing changes, further rounds cost nothing. The minimum is
  combined map-side, so hub vertices (large mail providers, reshipping
  addresses) do not concentrate in one task.
* :func:`connected_components` converges in O(log^2 n) rounds with the
  large-star / small-star alternation (Kiveris et al., "Connected
  Components in MapReduce and Beyond", 2014), independent of the graph's
  diameter, and yields the same labels as propagation run to a fixed point.

Every round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.text import prefixed_id
from cardwatch.session import materialize


def card_entity_edges(silver: DataFrame, card: str = "card1",
                      attributes: tuple[tuple[str, str], ...] = (("addr_", "addr1"),
                                                                  ("email_", "P_emaildomain"))
                      ) -> DataFrame:
    """Undirected edges card <-> attribute value, each as (a, b) and (b, a).

    One scan emits both directions of every edge; a null end removes the
    edge; a single distinct (hash aggregate, combined map-side) removes
    repeats.
    """
    c = prefixed_id("card_", card)
    pairs = []
    for prefix, col in attributes:
        v = prefixed_id(prefix, col)
        pairs.append(F.struct(c.alias("src"), v.alias("dst")))
        pairs.append(F.struct(v.alias("src"), c.alias("dst")))
    return (silver.select(F.explode(F.array(*pairs)).alias("e"))
                  .select("e.src", "e.dst")
                  .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                  .distinct())


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids of a symmetric edge list."""
    return edges.select(F.col("src").alias("id")).distinct()


def index_vertices(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number vertices 0.. in code-point order of their ids; return (int edges, id map).

    Minimum labels then compare 64-bit numbers instead of strings, so every
    round aggregates with a hash aggregate over narrow rows; the order is the
    ids' order, so the least number is the least id. Numbering uses
    distributed running totals (no single-task sort).
    """
    from cardwatch.operators.metrics import running_totals
    vertices = graph_vertices(edges).withColumn("_one", F.lit(1).cast("bigint"))
    numbered = running_totals(vertices, "id", ["_one"])
    id_map = numbered.select("id", (F.col("_one_upto") - 1).alias("vid")).checkpoint(eager=True)
    src = id_map.select(F.col("id").alias("src"), F.col("vid").alias("s"))
    dst = id_map.select(F.col("id").alias("dst"), F.col("vid").alias("d"))
    int_edges = (edges.join(src, "src").join(dst, "dst")
                      .select(F.col("s").alias("src"), F.col("d").alias("dst")))
    return int_edges, id_map


def _named(labels: DataFrame, id_map: DataFrame, label: str, out: str) -> DataFrame:
    """Map numbered ``id`` and ``label`` columns back to vertex ids."""
    ids = id_map.select(F.col("vid").alias("id"), F.col("id").alias("_name"))
    labs = id_map.select(F.col("vid").alias(label), F.col("id").alias("_lname"))
    return (labels.join(ids, "id").join(labs, label)
                  .select(F.col("_name").alias("id"), F.col("_lname").alias(out)))


def prepare_edges(edges: DataFrame) -> DataFrame:
    """Checkpoint the edges for the rounds that follow.

    They are not partitioned by source, as Spark could then no longer split
    the edges of a hub when it joins the labels.
    """
    return edges.checkpoint(eager=True)


def propagate_labels(edges: DataFrame, labels: DataFrame, news: DataFrame | None = None) -> DataFrame:
    """One synchronous round: each vertex takes the least of its own and its neighbours' labels.

    ``news`` (optional) are the labels that the round before changed. Then only
    these are sent, as every neighbour has already taken the others into account.
    Returns ``id, label, prev_label``.
    """
    sent = (edges.join((labels if news is None else news).select(F.col("id").alias("src"), "label"), "src")
                 .select(F.col("dst").alias("id"), F.col("label").alias("cand"),
                         F.lit(None).cast("string").alias("own")))
    own = labels.select("id", F.col("label").alias("cand"), F.col("label").alias("own"))
    return (sent.unionByName(own).groupBy("id")
                .agg(F.min("cand").alias("label"), F.min("own").alias("prev_label")))


def initial_labels(edges: DataFrame) -> DataFrame:
    """Every vertex labelled with its own id."""
    return graph_vertices(edges).select("id", F.col("id").alias("label"))


def propagate_rounds(edges: DataFrame, rounds: int,
                     on_round: Callable[[int, DataFrame], None] | None = None,
                     indexed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Run exactly ``rounds`` rounds of minimum-label propagation from own ids.

    ``on_round(i, labels)`` sees each round's checkpointed ``id, label,
    prev_label`` frame on numbered vertices (used for the convergence trace,
    which only counts labels). ``indexed`` reuses an earlier
    :func:`index_vertices` result. Returns ``id, label`` as vertex ids.
    """
    int_edges, id_map = indexed or index_vertices(edges)
    int_edges = prepare_edges(int_edges)
    labels, news, settled = initial_labels(int_edges), None, False
    for i in range(1, rounds + 1):
        if settled:
            labels = labels.select("id", "label", F.col("label").alias("prev_label"))
        else:
            labels = propagate_labels(int_edges, labels, news).checkpoint(eager=True)
            # Written, so that Spark knows when they are few and need no shuffle of the edges.
            news = materialize(labels.where(F.col("label") != F.col("prev_label")).select("id", "label"), "new_labels")
            settled = news.isEmpty()
        if on_round is not None:
            on_round(i, labels)
    return _named(labels.select("id", "label"), id_map, "label", "label")


def trace_rows(rounds: list[DataFrame]) -> DataFrame:
    """Distinct labels and changed vertices of each round's ``id, label, prev_label`` frame."""
    parts = [labels.agg(F.lit(i).cast("int").alias("round"),
                        F.count_distinct("label").alias("distinct_labels"),
                        F.count_if(F.col("label") != F.col("prev_label")).alias("changed_vertices"))
             for i, labels in enumerate(rounds, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def convergence_trace(edges: DataFrame, rounds: int = 12) -> DataFrame:
    """Distinct labels and changed vertices after each propagation round."""
    kept: list[DataFrame] = []
    propagate_rounds(edges, rounds, lambda i, labels: kept.append(labels))
    return trace_rows(kept)


def _adjacency(pairs: DataFrame) -> DataFrame:
    """Both directions of an undirected pair list, without self-loops."""
    return (pairs.select(F.col("u"), F.col("v"))
                 .unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
                 .where(F.col("u") != F.col("v")))


def _large_star(pairs: DataFrame) -> DataFrame:
    adj = _adjacency(pairs)
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    # Written before the join, so that Spark can split a hub's pairs.
    low = low.select("u", F.least("m", "u").alias("m")).checkpoint(eager=True)
    return (adj.where(F.col("v") > F.col("u")).join(low, "u")
               .select(F.col("v").alias("u"), F.col("m").alias("v"))
               .where(F.col("u") != F.col("v")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    adj = _adjacency(pairs).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    moved = (adj.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .where(F.col("u") != F.col("v")))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200,
                         indexed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Label every vertex with the least vertex id of its connected component.

    Alternates large-star and small-star until every pair points at a root
    (a vertex with no smaller neighbour). The number of rounds grows with
    log^2 of the vertex count, not with the diameter, so long address chains
    cost no extra rounds. ``indexed`` reuses an earlier
    :func:`index_vertices` result. Returns ``id, component_id``.
    """
    int_edges, id_map = indexed or index_vertices(edges)
    vertices = id_map.select(F.col("vid").alias("id"))
    pairs = (int_edges.where(F.col("src") < F.col("dst"))
                      .select(F.col("src").alias("u"), F.col("dst").alias("v"))
                      .checkpoint(eager=True))
    for _ in range(max_rounds):
        pairs = _small_star(_large_star(pairs)).checkpoint(eager=True)
        # After small-star each pair is (vertex, smaller vertex). Converged
        # when every vertex has one parent and no parent points further down.
        pointing = pairs.select(F.col("u").alias("v")).distinct()
        chained = pairs.join(pointing, "v", "left_semi").select("u")
        forked = pairs.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("u")
        if chained.unionByName(forked).isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    parent = pairs.groupBy("u").agg(F.min("v").alias("root"))
    labels = (vertices.join(parent, vertices.id == parent.u, "left")
                      .select("id", F.coalesce("root", "id").alias("component_id")))
    return _named(labels, id_map, "component_id", "component_id")


def component_sizes(labels: DataFrame, label: str = "component_id") -> DataFrame:
    """Vertices per component, all kinds counted, plus how many are cards."""
    return labels.groupBy(F.col(label).alias("component_id")).agg(
        F.count(F.lit(1)).alias("component_size"),
        F.count_if(F.col("id").startswith("card_")).alias("n_cards"))


def card_graph_features(labels: DataFrame, label: str = "component_id") -> DataFrame:
    """One row per card vertex: the card number, its component id and size.

    The size is joined back by component id. The giant component makes that
    key hot on the vertex side; the size side has one row per key, so
    adaptive skew-join splitting (or a runtime broadcast) keeps it balanced.
    """
    lab = labels.select("id", F.col(label).alias("component_id"))
    sizes = lab.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")).checkpoint(eager=True)
    cards = lab.where(F.col("id").startswith("card_"))
    return (cards.join(sizes, "component_id")
                 .select(F.expr("try_cast(substring(id, 6) AS BIGINT)").alias("card1"),
                         "component_id", "component_size"))


def top_components(card_graph: DataFrame, k: int = 20) -> DataFrame:
    """The k largest components among cards, ties broken by id; ranked from 1."""
    top = (card_graph.select("component_id", "component_size").distinct()
                     .orderBy(F.desc("component_size"), F.asc("component_id")).limit(k))
    w = Window.orderBy(F.desc("component_size"), F.asc("component_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "component_id", "component_size")


def size_cutoff(card_graph: DataFrame, q: float = 0.95) -> DataFrame:
    """One row: the interpolated q-quantile of component sizes (one value per component).

    ``percentile`` keeps a map of distinct sizes per partial aggregate, which
    stays small because sizes repeat heavily.
    """
    comps = card_graph.select("component_id", "component_size").distinct()
    return comps.agg(F.percentile(F.col("component_size"), F.lit(q)).cast("double")
                     .alias("cutoff"))


def large_components(card_graph: DataFrame, q: float = 0.95) -> DataFrame:
    """Components larger (strictly) than the q-quantile of sizes; the cutoff is broadcast."""
    comps = card_graph.select("component_id", "component_size").distinct()
    return (comps.crossJoin(F.broadcast(size_cutoff(card_graph, q)))
                 .where(F.col("component_size") > F.col("cutoff"))
                 .select("component_id", "component_size", "cutoff"))


def linked_card_risk(edges: DataFrame, confirmed: DataFrame, rounds: int = 12) -> DataFrame:
    """How close each card is to confirmed fraud: ``card1, confirmed, risk``.

    ``edges`` are those of :func:`card_entity_edges` and ``confirmed`` lists cards as
    ``card1``. A card's own risk is 1 if it is confirmed, else 0. In each round every
    address and domain takes the mean risk of its cards, and then every card
    half its own risk and half the mean of its addresses and domains. Means are
    combined before the shuffle, and each round is written, so that Spark can
    split the cards of a crowded domain.
    """
    links = materialize(edges.where(F.col("src").startswith("card_")).select(
        F.substring("src", 6, 20).cast("bigint").alias("card1"), F.col("dst").alias("entity")), "card_links")
    known = confirmed.select("card1").distinct().withColumn("confirmed", F.lit(True))
    own = materialize(links.select("card1").distinct().join(known, "card1", "left").select(
        "card1", F.coalesce("confirmed", F.lit(False)).alias("confirmed")), "card_own_risk")
    own_risk = F.col("confirmed").cast("double")
    risk = own.select("card1", "confirmed", own_risk.alias("risk"))
    for _ in range(rounds):
        around = materialize(links.join(risk, "card1").groupBy("entity").agg(F.avg("risk").alias("risk")), "entity_risk")
        near = links.join(around, "entity").groupBy("card1").agg(F.avg("risk").alias("near"))
        risk = materialize(own.join(near, "card1").select(
            "card1", "confirmed", (own_risk / 2 + F.col("near") / 2).alias("risk")), "card_risk")
    return risk
