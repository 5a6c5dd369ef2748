"""Connected components of a long table of links between numeric ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
                        .alias("e")).select("e.u", "e.v")


def _least_around(neighbours: DataFrame) -> DataFrame:
    """For every ``u`` the least of itself and the ids beside it.

    Written before it is joined, so that Spark can still split that join where
    one ``u`` has very many neighbours.
    """
    return materialize(neighbours.groupBy("u").agg(F.min("v").alias("m"))
                                 .select("u", F.least("u", "m").alias("m")), "least-neighbours")


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked id reaches.

    ``links`` has long columns ``a`` and ``b``, in any direction, repeats
    allowed. Returns ``id, component_id`` for the ids that occur in it. Alternates
    the large-star and small-star steps of Kiveris et al. (2014), whose number
    grows with the logarithm of the table and not with the longest path.
    """
    pairs = materialize(links.where("a != b").select("a", "b").distinct(), "links")
    while True:
        around = _both_ways(pairs)
        large = materialize(around.where("v > u").join(_least_around(around), "u")
                                  .select(F.col("v").alias("u"), F.col("m").alias("v")), "large-star")
        least = _least_around(large)
        pairs = materialize(large.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                                 .unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
                                 .where("a != b").distinct(), "small-star")
        # Done when every id points at one other, and that one at none.
        ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("e"))
        ups = ends.groupBy("e.id").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least"))
        if ups.where("ups > 1 or (ups = 1 and least = 0)").isEmpty():
            break
    roots = pairs.select(F.col("b").alias("a"), "b").distinct()
    return pairs.unionByName(roots).select(F.col("a").alias("id"), F.col("b").alias("component_id"))
