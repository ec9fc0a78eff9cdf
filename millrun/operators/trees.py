"""Totals along the branches of trees of any depth, in as many rounds as the logarithm of the depth.

Nodes are rows with ``node`` and ``parent`` (NULL for a root).  In each round a
node looks twice as far up as before, so a chain of a million orders takes
twenty rounds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun.operators.graph import reliable
from millrun.operators.prefix import prefix_totals


def branch_totals(nodes: DataFrame, above=(), below=(), highest=()) -> DataFrame:
    """``nodes`` with some columns replaced by totals.

    ``above``: the sum over the node and all nodes above it; ``below``: over
    the node and all below it; ``highest``: the greatest value of the node and
    all below it.  No column may hold NULLs, every parent is a row, and no
    chain loops.
    """
    above, below, highest = list(above), list(below), list(highest)
    state = reliable(nodes.withColumn("_up", F.col("parent")))
    while not state.where("_up is not null").isEmpty():
        target = state.select(F.col("node").alias("_up"), F.col("_up").alias("_far"), *[F.col(c).alias(f"_a_{c}") for c in above])
        new = state.join(target, "_up", "left")
        if below or highest:
            gathered = state.where("_up is not null").groupBy(F.col("_up").alias("node")).agg(
                *[F.sum(c).alias(f"_b_{c}") for c in below], *[F.max(c).alias(f"_b_{c}") for c in highest])
            new = new.join(gathered, "node", "left")

        def total(c):
            if c in above:
                found = F.col(c) + F.coalesce(F.col(f"_a_{c}"), F.lit(0))
            elif c in below:
                found = F.col(c) + F.coalesce(F.col(f"_b_{c}"), F.lit(0))
            else:
                found = F.greatest(c, f"_b_{c}") if c in highest else F.col(c)
            return found.cast(nodes.schema[c].dataType).alias(c)

        state = reliable(new.select(*[total(c) for c in nodes.columns], F.col("_far").alias("_up")))
    return state.drop("_up")


def opened_loops(nodes: DataFrame) -> DataFrame:
    """``nodes`` with each loop of parents opened at its smallest node, which nodes on the loop have in ``loop``.

    Looking up far enough, every node below a loop sees a node on it, and from
    then on the nodes seen no longer become fewer: they are the loops.
    """
    state = reliable(nodes.select("node", F.col("parent").alias("_up")))
    seen = state.where("_up is not null").select("_up").distinct().count()
    while seen:
        far = state.select(F.col("node").alias("_up"), F.col("_up").alias("_far"))
        state = reliable(state.join(far, "_up", "left").select("node", F.col("_far").alias("_up")))
        before, seen = seen, state.where("_up is not null").select("_up").distinct().count()
        if seen == before:
            break
    on = reliable(nodes.join(state.where("_up is not null").select(F.col("_up").alias("node")).distinct(), "node", "left_semi")
                  .select("node", F.col("parent").alias("_up"), F.least("node", "parent").alias("first")))
    moved = not on.isEmpty()
    while moved:
        far = on.select(F.col("node").alias("_up"), F.col("_up").alias("_far"), F.col("first").alias("_first"))
        on = reliable(on.join(far, "_up").select("node", F.col("_far").alias("_up"), F.least("first", "_first").alias("first"),
                                                 (F.col("_first") < F.col("first")).alias("_moved")))
        moved = not on.where("_moved").isEmpty()
    return nodes.join(on.select("node", "first"), "node", "left").select(
        *[c for c in nodes.columns if c != "parent"],
        F.when(~F.col("node").eqNullSafe(F.col("first")), F.col("parent")).alias("parent"), F.col("first").alias("loop"))


def numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``start`` and ``end``: what is below a node has its ``start`` in the node's range.

    ``tree`` is the root's ``start``.  Brothers and sisters, of whom one parent
    may have very many, are lined up in pieces.
    """
    sizes = branch_totals(nodes.select("node", "parent", F.lit(1).cast("long").alias("size")), below=["size"])
    earlier = prefix_totals(sizes, ["parent"], ["node", "size"], "size", "start", strict=True, dtype="long")
    root = F.col("parent").isNull()
    placed = branch_totals(earlier.select(
        "node", "parent", "size", (F.col("start") + F.when(root, 0).otherwise(1)).alias("start"),
        F.when(root, F.col("start")).otherwise(0).alias("tree")), above=["start", "tree"])
    return nodes.join(placed.select("node", "tree", "start", (F.col("start") + F.col("size")).alias("end")), "node")


def topmost(members: DataFrame, keys) -> DataFrame:
    """Of the nodes that share ``keys``, those with no other of them above; ``members`` are :func:`numbered`, each once.

    Only nodes of one tree are compared, so keys with very many nodes are spread over their trees.
    """
    before = Window.partitionBy(*keys, "tree").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    return members.withColumn("_end", F.max("end").over(before)).where("_end is null or _end <= start").drop("_end")
