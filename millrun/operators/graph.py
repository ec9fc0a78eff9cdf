"""Loops and levels of a directed graph given as (``parent``, ``child``) rows; nodes may be of any type that sorts.

Every step is a join over all edges that are still in play, stored with
``checkpoint()``, so nothing of the graph passes through the driver and a lost
executor recomputes one step.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun.sources.store import checkpoint_root


def reliable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; its lineage ends there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _without_ends(edges: DataFrame) -> DataFrame:
    """The edges left once those that start or end at a loose end are gone, again and again."""
    size = edges.count()
    while size:
        edges = reliable(
            edges.join(edges.select(F.col("child").alias("parent")).distinct(), "parent", "left_semi")
            .join(edges.select(F.col("parent").alias("child")).distinct(), "child", "left_semi"))
        before, size = size, edges.count()
        if size == before:
            break
    return edges


def loops(edges: DataFrame) -> DataFrame:
    """Nodes on loops, as (``node``, ``loop``): two nodes share a loop when each leads to the other.

    Each node takes the greatest node that leads to it as its colour.  The
    nodes that lead back to the node that named their colour share its loops;
    they are set aside, and the rest is coloured again.
    """
    edges = edges.select("parent", "child").distinct()
    found = [edges.where("parent = child").select(F.col("parent").alias("node"), F.col("parent").alias("loop"))]
    left = _without_ends(reliable(edges.where("parent != child")))
    while not left.isEmpty():
        colours = reliable(left.select(F.col("parent").alias("node")).distinct().withColumn("loop", F.col("node"))
                           .withColumn("_moved", F.lit(True)))
        while not colours.where("_moved").isEmpty():
            reached = left.join(colours.where("_moved").select(F.col("node").alias("parent"), F.col("loop").alias("_from")),
                                "parent").groupBy(F.col("child").alias("node")).agg(F.max("_from").alias("_from"))
            colours = reliable(colours.drop("_moved").join(reached, "node", "left").select(
                "node", F.greatest("loop", "_from").alias("loop"),
                F.coalesce(F.col("_from") > F.col("loop"), F.lit(False)).alias("_moved")))
        same = left.join(colours.select(F.col("node").alias("parent"), "loop"), "parent").join(
            colours.select(F.col("node").alias("child"), "loop"), ["child", "loop"])
        new = colours.where("node = loop").select("node", "loop")
        back = [new]
        while not new.isEmpty():
            seen = reduce(DataFrame.unionByName, back)
            new = reliable(same.join(new.withColumnRenamed("node", "child"), ["child", "loop"]).select(
                F.col("parent").alias("node"), "loop").distinct().join(seen, ["node", "loop"], "left_anti"))
            back.append(new)
        seen = reduce(DataFrame.unionByName, back)
        # A node that only leads to itself through no other is on no loop.
        found.append(seen.join(seen.groupBy("loop").count().where("count > 1"), "loop", "left_semi").select("node", "loop"))
        left = _without_ends(reliable(
            left.join(seen.select(F.col("node").alias("parent")), "parent", "left_anti")
            .join(seen.select(F.col("node").alias("child")), "child", "left_anti")))
    return reliable(reduce(DataFrame.unionByName, found).groupBy("node").agg(F.max("loop").alias("loop")))


def levels(edges: DataFrame) -> DataFrame:
    """Length of the longest path to each node that has a parent, as (``node``, ``level``). ``edges`` has no loops.

    Edges from nodes without parents are taken away round by round; a node's
    level is the number of rounds in which it still has a parent.  Nodes
    without children, often nearly all, take no part in that: they lie one
    level below their lowest parent.
    """
    edges = edges.select("parent", "child")
    left = reliable(edges.join(edges.select(F.col("parent").alias("child")).distinct(), "child", "left_semi").distinct())
    rounds = [left.select(F.col("child").alias("node")).where("false")]
    while not left.isEmpty():
        children = left.select(F.col("child").alias("node")).distinct()
        rounds.append(children)
        left = reliable(left.join(children.withColumnRenamed("node", "parent"), "parent", "left_semi"))
    inner = reduce(DataFrame.unionByName, rounds).groupBy(F.col("node").alias("parent")).agg(F.count(F.lit(1)).alias("level"))
    return reliable(edges.join(inner, "parent", "left").groupBy(F.col("child").alias("node")).agg(
        (F.coalesce(F.max("level"), F.lit(0)) + 1).alias("level")))
