"""Connected components of an edge table, without gathering it anywhere.

Alternates two regroupings of the edges until nothing changes.  In the first,
each node's larger neighbours move to its smallest neighbour; in the second,
its smaller neighbours do.  Both keep every component connected, and in the
end each node has one edge, to the smallest node of its component.  A node
with very many neighbours is joined with its minimum, never gathered, so
adaptive execution can split it.  The minima are as many as the nodes and are
never broadcast, however small Spark estimates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import checkpoint_dir

MAX_STEPS = 100


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges`` (a > b) regrouped at a for ``larger=False``, else at both ends."""
    at = edges if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = at.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = at.join(smallest.hint("merge"), "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for
    every node of ``edges`` (columns a and b of one type) that isn't itself
    the smallest.  Nulls and self-edges are ignored; no edges, no rows."""
    checkpoint_dir(edges.sparkSession)
    current = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a is not null and b is not null and a != b").distinct().checkpoint())
    before = None
    for _ in range(MAX_STEPS):
        state = current.agg(F.count(F.lit(1)).alias("n"),
                            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = _towards_smallest(_towards_smallest(current, True), False).checkpoint()
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")
