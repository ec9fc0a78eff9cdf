"""Mixing sources to target weights.

Every source gets a target number of words.  Whole epochs of a source come
first; the rest of its target is a weighted random selection after
Efraimidis and Spirakis: each document draws an exponential time scaled by its
quality weight, and the documents with the shortest times are taken until their
words reach the budget.  The key kept for it is ``exp(-time)``, largest first.
Rates are at least 1, so no part of the key range is crowded.

Documents are neither sorted nor shuffled for this.  Words are summed per
source and slice of the key range, the slice in which a budget ends is found
by a prefix sum over at most ``SLICES`` rows per source, and cut again in the
same way while it holds more than ``ORDERED`` documents.  Only the documents of
that last slice are ordered.  What remains is a cut-off key per source, which
decides for each document on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrun.llm.batches import stored

SLICES = 1 << 16
DEPTH = 3  # cuts at most; slices are then 2**-48 wide, and only copies of a document still share one
ORDERED = 100_000  # documents of a source that one task may order
LIGHTEST = 0.1  # quality weight of text full of digits and symbols
SYMBOLS = "0123456789#$%&*@{}[]<>|\\^~=+_"
LIMIT = 3.0  # times its own size that a source may fill


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """1 for plain prose, falling to 0.1 as digits and symbols take up a quarter of the text."""
    left = F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(LIGHTEST), 1 - 4 * (1 - left / F.greatest(F.length(text), F.lit(1)))), F.lit(1.0))


def selection_key(seed: int, *identity, weight: Column) -> Column:
    """``exp(-t)`` of an exponential time with rate ``weight``: between 0 and 1, larger is earlier."""
    u = (F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.exp(F.log(u) / weight)


def targets(sources: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order (null last) weigh ``weights`` in turn and
    share the total size by weight.  No target exceeds ``LIMIT`` times the
    source's size; the excess goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int") + 1)
    weighed = stored(sources.withColumn("weight", weight), "source-weights")
    total = float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        capped = F.col("source_size") * LIMIT <= F.col("weight") * rate
        filled, n, open_ = weighed.agg(F.sum(F.when(capped, F.col("source_size") * LIMIT)), F.count_if(capped),
                                       F.sum(F.when(~capped, F.col("weight")))).first()
        if n == full or not open_:
            break
        rate, full = (total - (filled or 0.0)) / open_, n
    return weighed.select("source", "source_size",
                          F.least(F.col("source_size") * LIMIT, F.col("weight") * rate).alias("target"))


def by_source(rows: DataFrame, table: DataFrame, limit: int = 100_000) -> DataFrame:
    """Left join on a null-safe ``source``; a table of at most ``limit`` rows is broadcast, a larger one is shuffled."""
    table = table.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(table) if table.count() <= limit else table, F.col("source").eqNullSafe(F.col("_source")),
                     "left").drop("_source")


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    key = selection_key(seed, F.col("doc_id"), F.col("text"), weight=quality_weight(F.col("text")) / LIGHTEST)
    return documents.withColumn("_size", word_count(F.col("text"))).withColumn("_key", key)


def _sliced(sized: DataFrame, low, depth: int) -> DataFrame:
    """Adds ``_slice``: which of ``SLICES`` equal parts of the key range from ``low`` on, itself the ``depth``-th cut, holds it."""
    part = F.floor((F.col("_key") - low) * float(SLICES**depth))
    return sized.withColumn("_slice", F.least(part, F.lit(SLICES - 1)))


def _summed(sliced: DataFrame) -> DataFrame:
    return sliced.groupBy("source", "_slice").agg(F.sum("_size").alias("_words"), F.count("*").alias("_rows"))


def _edges(slices: DataFrame, ranges: DataFrame, depth: int) -> DataFrame:
    """Per source the slice in which its budget ends.

    ``ranges`` has the key range that was sliced (from ``_low`` on), the budget
    (``_left``) and the words of all larger keys (``_base``); so has the result.
    """
    order = Window.partitionBy("source").orderBy(F.desc("_slice"))
    ends = by_source(slices.withColumn("_upto", F.sum("_words").over(order)), ranges)
    upto = F.col("_base") + F.col("_upto")
    return stored(
        ends.where((upto >= F.col("_left")) & (upto - F.col("_words") < F.col("_left")))
        .select("source", (F.col("_low") + F.col("_slice") / float(SLICES**depth)).alias("_low"), "_left",
                (upto - F.col("_words")).alias("_base"), "_rows"),
        "mix-edges",
    )


def _within(sized: DataFrame, edge: DataFrame, depth: int) -> DataFrame:
    """The documents in their source's slice of ``edge``, with its columns."""
    high = F.col("_low") + 1 / float(SLICES**depth)
    return by_source(sized.select("source", "_size", "_key"), edge.drop("_rows")).where(
        (F.col("_key") >= F.col("_low")) & ((F.col("_key") < high) | (high >= 1)))


def cutoffs(sized: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``epochs`` and the ``cutoff`` key of the last, partial one."""
    slices = stored(_summed(_sliced(sized, F.lit(0.0), 1)), "mix-slices")
    plan = targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights)
    size = F.col("source_size")
    plan = plan.withColumn("epochs", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0))
    budget = (F.col("target") - F.col("epochs") * size).alias("_left")
    edge = _edges(slices, plan.select("source", budget, F.lit(0.0).alias("_low"), F.lit(0).cast("long").alias("_base")), 1)
    inside, depth = _within(sized, edge, 1), 1
    while depth < DEPTH and (edge.agg(F.max("_rows")).first()[0] or 0) > ORDERED:
        inside, depth = stored(inside, "mix-inside"), depth + 1
        edge = _edges(_summed(_sliced(inside, F.col("_low"), depth)), edge.drop("_rows"), depth)
        inside = _within(inside, edge, depth)
    # Copies of a document have one key and come as one row.
    ordered = inside.groupBy("source", "_key", "_size", "_low", "_left", "_base").agg(F.sum("_size").alias("_words"))
    # A document is taken if the budget is nearer to its end than to its start.
    upto = F.sum("_words").over(Window.partitionBy("source").orderBy(F.desc("_key")))
    last = (
        ordered.withColumn("_taken", F.col("_base") + upto - F.col("_size") / 2 <= F.col("_left"))
        .groupBy("source").agg(F.min(F.when(F.col("_taken"), F.col("_key"))).alias("_last"), F.first("_low").alias("_low"))
        .select("source", F.coalesce("_last", F.col("_low") + 1 / float(SLICES**depth)).alias("cutoff"))
    )
    return stored(by_source(plan, last).select("source", "source_size", "target", "epochs", "cutoff"), "mix-cutoffs")


def mix(documents: DataFrame, weights=(1, 2, 3), seed: int = 7, keep=("doc_id",)) -> DataFrame:
    """How often the mix takes each document.

    Returns every document's ``keep`` columns with ``size`` (words),
    ``source_size``, ``target`` (words its source should give), ``copies``
    and ``taken`` (words taken, repeats counted).  ``keep`` columns with these
    names are replaced.  Null texts have size 0; null sources form one source.
    The choice depends on id, text and seed only, so reruns agree; rows
    repeated whole are taken together.
    """
    new = ("size", "source_size", "target", "copies", "taken")
    carried = [c for c in dict.fromkeys(keep) if c not in new]
    whole = "text" in carried
    sized = _sized(documents, seed)
    slim = stored(sized.select(*[c for c in carried if c != "text"], *([] if "source" in carried else ["source"]),
                               "_size", "_key"), "mix-sizes")
    plan = cutoffs(slim, weights)
    copies = (F.col("epochs") + (F.coalesce(F.col("_key") >= F.col("cutoff"), F.lit(False))).cast("long"))
    return by_source(sized if whole else slim, plan).withColumn("copies", copies).select(
        *carried, F.col("_size").alias("size"), F.col("source_size").cast("long").alias("source_size"),
        F.col("target").cast("double").alias("target"), F.col("copies").cast("long").alias("copies"),
        (F.col("_size") * F.col("copies")).cast("long").alias("taken"))
