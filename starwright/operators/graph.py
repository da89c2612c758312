"""Connected components in a number of rounds that grows with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.config import reliable_checkpoint


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger end in ``hi``, without loops."""
    return (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .filter("hi <> lo").distinct())


def linked_components(edges: DataFrame) -> DataFrame:
    """Component of every node in the links ``edges(a, b)``, both of one type that has an order.

    Returns ``(node, component)`` with the smallest node of each component. Each round links the
    larger neighbours of every node to its smallest neighbour, then the smaller ones. Chains
    shorten by a constant factor a round, and the links end as one star per component. Each step
    is an aggregate, which combines before it shuffles, and a join that adaptive execution can
    split where one node has very many links.
    """
    links = reliable_checkpoint(_oriented(edges))
    seen = None
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = _oriented(both.filter("v > u").join(nearest, "u")
                           .select(F.col("v").alias("a"), F.col("m").alias("b")))
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        links = reliable_checkpoint(_oriented(
            larger.join(smallest, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
            .union(smallest.select(F.col("hi").alias("a"), F.col("m").alias("b")))))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every entity in ``edges(entity bigint, value string)``.

    Entities link when they share a value (an e-mail, a phone): each is linked to the smallest
    entity with that value, so no pairs within a value are formed. Returns
    ``(entity, component)`` where ``component`` is the smallest entity id of the entity's
    connected component. Entities without an edge do not appear.
    """
    known = edges.select("entity", "value").filter("entity IS NOT NULL AND value IS NOT NULL").distinct()
    first = known.groupBy("value").agg(F.min("entity").alias("first"))
    linked = linked_components(known.join(first, "value").select(F.col("entity").alias("a"), F.col("first").alias("b")))
    return (known.select("entity").distinct()
            .join(linked.withColumnRenamed("node", "entity"), "entity", "left")
            .select("entity", F.coalesce("component", "entity").alias("component")))
