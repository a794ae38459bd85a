"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.storage import stored


def _parents(links: DataFrame) -> DataFrame:
    """For each node the end of the chain that leads from it to ever smaller
    neighbours. Each round doubles the steps taken."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    parent = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "parents")
    while True:
        onward = parent.select(F.col("a").alias("to"), F.col("to").alias("next"))
        jumped = stored(parent.join(onward, "to").select("a", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "parents")
        parent = jumped.select("a", "to")
        if jumped.where("moved").isEmpty():
            return parent


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link ``a, b``; a component is named
    by its smallest node. Each round merges nodes into their smallest known
    relative and keeps only the links between what remains, so a node with very
    many links is met once."""
    left = stored(links.select("a", "b").where("a != b").distinct(), "links")
    found = None
    while not left.isEmpty():
        parent = _parents(left)
        if found is None:
            found = parent.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            onward = parent.select(F.col("a").alias("component"), F.col("to").alias("next"))
            found = stored(found.join(onward, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")), "components")
        ends = left.join(parent.toDF("a", "to_a"), "a").join(parent.toDF("b", "to_b"), "b")
        left = stored(ends.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    return found
