"""Connected components of a graph of any size, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.parts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of the edges ``a``, ``b`` (longs).

    Every round hooks each node to its smallest neighbour, follows these hooks twice, and goes on with the graph
    of what they lead to, which has at most half as many nodes. The hooks of all rounds are joined at the end, the
    smallest first. Rounds are stored as tables, so that small ones are read by few tasks and joined without a shuffle.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ordered = lambda e: e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    edges, rounds = stored(ordered(edges), "edges"), []
    while not rounds or not edges.isEmpty():
        hooks = stored(both(edges).groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "hooks")
        once = _follow(hooks, hooks)
        rounds.append(stored(_follow(once, hooks), "hooks"))
        edges = stored(ordered(edges.join(rounds[-1].toDF("a", "to_a"), "a").join(rounds[-1].toDF("b", "to_b"), "b")
                               .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "edges")
    roots = rounds.pop()
    while rounds:
        roots = _follow(rounds.pop(), roots)
    return stored(roots, "components")


def _follow(hooks: DataFrame, further: DataFrame) -> DataFrame:
    """``hooks`` led on to where ``further`` leads from their roots; roots that it doesn't hold stay."""
    further = further.toDF("root", "next")
    return hooks.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
