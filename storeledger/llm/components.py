"""Connected components of a graph that only ever lives in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.union(back).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); the component is its least node.

    Union-find by contraction: each round every node joins the neighbour that a
    hash of the round ranks first, and the edges are redrawn between what
    remains. The hash differs by round, so long chains shrink as fast as stars
    and the rounds grow with the logarithm of the largest component. Edges
    without a partner (null or equal ends) are ignored; repeated ones do no harm.
    """
    rest = stored(_both_ways(edges.select("a", "b")), "edges")
    steps = []
    while not rest.isEmpty():
        rank = F.xxhash64("b", F.lit(len(steps)))
        own = F.struct(F.xxhash64("a", F.lit(len(steps))).alias("rank"), F.col("a").alias("b"))
        first = F.min(F.struct(rank.alias("rank"), "b"))
        joined = rest.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own).getField("b").alias("root"))
        steps.append(stored(joined, "roots"))
        to = [steps[-1].select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
        moved = rest.join(to[0], "a").join(to[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        rest = stored(moved.where("a <> b").distinct(), "edges")
    if not steps:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back: each round is joined once, and later ones are ever shorter.
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = step.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    found = stored(found, "components")
    return found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
