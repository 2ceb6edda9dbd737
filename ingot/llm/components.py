"""Connected components of a graph of any size, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: the neighbours of each node move to its smallest neighbour (or to itself, if smaller)."""
    both = edges if larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.select("a", F.col("root").alias("b")))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges(a, b)``: the component is its smallest node.

    Large-star and small-star steps alternate until the edges are stars.  Each round is written, and no node's
    neighbours ever meet in memory.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = scratch.keep(edges, f"{name}-0")
    seen, round_no = None, 0
    while True:
        # The edges are stars once no round changes them; their sum of hashes stands for the set.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen, round_no = now, round_no + 1
        edges = scratch.keep(_hook(_hook(edges, larger_only=False), larger_only=True), f"{name}-{round_no}")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
