"""Connected components of a graph given by its edges, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import DEFAULT_HOT_ROWS, skew_join

# Edges that make a task worth its start; a small graph takes one task a core, however many partitions shuffles have.
TASK_EDGES = 50_000


def _stars(edges: DataFrame, both: bool, hot_rows: int | None, tasks: int) -> DataFrame:
    """Point each node's neighbours (and, with `both` False, the node) at the smallest of them.

    With `both`, nodes see all neighbours and re-point the larger ones; otherwise each node sees
    only smaller neighbours.  Alternating the two leaves stars whose centre is the smallest node.
    Nodes with `hot_rows` neighbours or more are spread over tasks; None says that there are none.
    Each step runs in at most about `tasks` tasks.
    """
    seen = edges.select(F.greatest("a", "b").alias("n"), F.least("a", "b").alias("m"))
    if both:
        seen = seen.union(seen.select(F.col("m").alias("n"), F.col("n").alias("m")))
    least = seen.groupBy("n").agg(F.min("m").alias("low")).withColumn("low", F.least("n", "low"))
    if both:
        seen = seen.where("m > n")
    joined = skew_join(seen, least, "n", hot_rows=hot_rows) if hot_rows else seen.join(least, "n")
    moved = joined.select(F.col("m").alias("a"), F.col("low").alias("b"))
    if not both:
        moved = moved.union(least.select(F.col("n").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Nodes of the edges (columns a, b) with the smallest node they reach: node, root.

    Works in rounds whose number grows with the logarithm of the longest path; each round is
    checkpointed.  No edges give an empty result; repeated edges and loops change nothing.
    The neighbours of a node with `hot_rows` of them or more are dealt over several tasks.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    digest = None
    while True:
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == digest or not now[0]:
            break
        digest = now
        hot = hot_rows if now[0] >= hot_rows else None  # no node has more neighbours than there are edges
        tasks = max(edges.sparkSession.sparkContext.defaultParallelism, now[0] // TASK_EDGES)
        larger = _stars(edges.coalesce(tasks), both=True, hot_rows=hot, tasks=tasks)
        edges = _stars(larger, both=False, hot_rows=hot, tasks=tasks).checkpoint()
    return (edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
