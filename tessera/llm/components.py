"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch


def _to_smallest_neighbor(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the smallest node next to it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("a"), F.col("least").alias("b")).distinct())


def _to_smallest_parent(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    rest = links.join(least, "a").where("b > least").select("b", "least")
    return rest.union(least).toDF("a", "b").distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("child").alias("parents"), F.max("parent").alias("parent"))
            .where("parents > 1 or parents = 1 and parent = 1").isEmpty())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """One row ``(node, component)`` for each node of ``links (a, b)``; a component is named by its smallest node.

    The number of passes grows with the logarithm of the component sizes.
    Links from a node to itself and nulls are passed over.
    """
    links = scratch.save(links.toDF("a", "b").where("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_settled(links):
        wide = scratch.save(_to_smallest_neighbor(links))
        after = scratch.save(_to_smallest_parent(wide))
        scratch.drop(links, wide)
        links = after
    return links.union(links.select("b", "b").distinct()).toDF("node", "component")
