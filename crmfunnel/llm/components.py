"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmfunnel.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of ``edges`` (a, b).

    In every round each node hooks onto the first of its neighbours and
    itself, and the graph shrinks to the nodes hooked onto.  The order is by
    number and by hash in turn, so that stars shrink at once and chains by a
    constant factor per round; the loop ends when no edge is left.  Each
    round's tables are written to shared storage.  A node with very many edges
    is pre-aggregated per task, and joins on it can be split.
    """
    edges = stored(edges.filter(F.col("a") != F.col("b")).distinct(), "edges")
    hooks: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn = len(hooks)

        def ranked(end: str, turn: int = turn) -> Column:
            rank = F.xxhash64(end, F.lit(turn)) if turn % 2 else F.col(end).cast("long")
            return F.struct(rank.alias("rank"), F.col(end).alias("node"))

        first = F.least(F.min(ranked("b")), F.min(ranked("a")))["node"]
        hook = stored(both.groupBy("a").agg(first.alias("root")).withColumnRenamed("a", "node"), "hooks")
        hooks.append(hook)
        for end in ("a", "b"):
            edges = edges.join(hook.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = stored(edges.filter(F.col("a") != F.col("b")).distinct(), "edges")
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = hooks[0]
    for hook in hooks[1:]:
        further = hook.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    roots = stored(roots, "roots")
    smallest = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "components")
    return roots.join(smallest, "root").select("node", "component")

