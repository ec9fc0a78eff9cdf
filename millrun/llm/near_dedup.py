"""Near-duplicate texts by BagMinHash signatures, banding and verified multiset overlap.

A text is the multiset of its five-word shingles.  BagMinHash gives every
shingle a Poisson process over its count, cut into doubling intervals, and
keeps the earliest point per signature component; two components agree with a
probability equal to the weighted Jaccard similarity.  Texts whose signatures
agree in a band of components are candidates, and each candidate pair is
verified on the shingles themselves.

Groups of copies can hold a large share of all rows, so pairs within a group are
never listed.  Identical texts are combined first.  Every band value then links
its texts to one pivot, the text that meets the most others.  Where a band value
still holds unconnected texts, those are compared with all its others: as joined
pairs in small crowds, and block against block inside tasks in large ones, which
return only the links that connect something new.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from millrun.llm.batches import WORDS, columns, slices, stored
from millrun.llm.hashing import prefix_sums, scrambled, span_hashes

SHINGLE = 5
BANDS, ROWS = 25, 5
SIGNED = columns(bands=T.ArrayType(T.LongType()), items=T.ArrayType(T.IntegerType()))

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts in order, and each word's row."""
    texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column]
    data = np.frombuffer(b" " + b" ".join(t.translate(WORDS) for t in texts) + b" ", np.uint8)
    ends_of = np.cumsum([len(t) + 1 for t in texts])
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(ends_of, starts)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (row, 44-bit hash, count), ordered by row; a text of fewer words is one shingle."""
    words, rows = word_hashes(column)
    n = len(words)
    sums = np.zeros(n, _U)
    for k in range(SHINGLE):
        same = rows[k:] == rows[:n - k]
        sums[:n - k] += np.where(same, scrambled(words[k:] + _U(0x9E3779B97F4A7C15 * (k + 1) % 2**64)), _U(0))
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    whole = np.zeros(n, bool)
    whole[:max(0, n - SHINGLE + 1)] = rows[SHINGLE - 1:] == rows[:max(0, n - SHINGLE + 1)]
    use = whole | first
    keys = np.sort((rows[use].astype(_U) << _U(44)) | (scrambled(sums[use]) >> _U(20)))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _U(44)).astype(np.int64), keys & _U((1 << 44) - 1), counts


def bag_minhash(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Signatures of ``size`` components; rows without elements get zeros.

    Interval 0 of an element is the weight (0, 1], interval k the weight
    (2**(k-1), 2**k].  Points of an interval arrive at a rate in proportion to
    its length and count only if they fall within the element's own weight, so
    elements of different weight share the points of their common part.  A row
    stops at a time by which all components are nearly surely filled; the few
    rows where one is not are done again with twice that time.
    """
    best = np.full(n_rows * size, np.inf)
    weight = np.bincount(rows, weights=counts, minlength=n_rows)
    limit = (math.log(size) + 5) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        own = np.flatnonzero(todo[rows])
        levels = np.ceil(np.log2(counts[own])).astype(np.int64) + 1
        at = np.repeat(own, levels)
        level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
        length = np.exp2(np.maximum(level - 1, 0))
        low = np.where(level > 0, length, 0)
        state = scrambled(hashes[at] * _STEP + level.astype(_U) + _U(1))
        row, reach, time = rows[at], (counts[at] - low) / length, np.zeros(len(at))
        while len(at):
            state = state + _STEP
            draw = scrambled(state)
            time = time - np.log(((draw >> _U(12)).astype(float) + 0.5) * 2.0**-52) / (length * size)
            go = time <= limit[row]
            at, length, state, row, reach, time = (x[go] for x in (at, length, state, row, reach, time))
            draw = scrambled(draw[go] ^ _STEP)
            hit = (draw >> _U(32)).astype(float) * 2.0**-32 < reach
            place = (draw & _U(0xFFFFFFFF)) % _U(size)
            np.minimum.at(best, row[hit] * size + place[hit].astype(np.int64), time[hit])
        todo &= np.isinf(best.reshape(n_rows, size)).any(axis=1)
        limit = limit * 2
    return np.where(weight[:, None] > 0, best.reshape(n_rows, size), 0.0)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of ``ROWS`` components."""
    bits = np.ascontiguousarray(signatures).view(_U).reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=_U) * _STEP, bits.shape[:2])
    for k in range(ROWS):
        keys = scrambled((keys ^ bits[:, :, k]) * _U(0xD6E8FEB86659FD93) + _U(k + 1))
    return keys.view(np.int64)


def _sign(batches):
    kinds = to_arrow_schema(SIGNED)
    for batch in slices(batches, "text", 2 << 20):
        rows, hashes, counts = shingles(batch.column("text"))
        n = batch.num_rows
        keys = band_keys(bag_minhash(rows, hashes, counts, n, BANDS * ROWS))
        some = np.bincount(rows, minlength=n) > 0
        bands = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32),
                                         pa.array(keys[some].ravel()))
        # Every repeat of a shingle is an element of its own, so common elements measure the multiset overlap.
        at = np.repeat(np.arange(len(rows)), counts)
        repeat = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        items = (scrambled(hashes[at] + repeat.astype(_U) * _STEP) >> _U(32)).astype(np.uint32).view(np.int32)
        ends = np.cumsum(np.bincount(rows[at], minlength=n))
        items = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(items))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), bands.cast(kinds[0].type),
                                          items.cast(kinds[1].type)], ["doc_id", "digest", *kinds.names])


def connected(links: DataFrame) -> DataFrame:
    """Smallest member (``root``) of each node's component, for links ``a``, ``b`` (large-star and small-star steps)."""
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def verified(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose multisets of shingles overlap by ``similarity`` or more."""
    one = items.select(F.col("digest").alias("a"), F.col("items").alias("_a"))
    two = items.select(F.col("digest").alias("b"), F.col("items").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(one, "a").join(two, "b").where(
        common >= similarity * (F.size("_a") + F.size("_b") - common)).select("a", "b")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with their component, of the band values that hold more than one component."""
    rooted = members.join(groups, F.col("digest") == F.col("node"), "left").select(
        "band", "digest", "n", "crowd", F.coalesce("root", "digest").alias("root"))
    several = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                         F.sum("n").alias("weight")).where("low != high")
    return stored(rooted.join(several.select("band", "weight"), "band"), "apart")


def _within_crowds(members: DataFrame, items: DataFrame, similarity: float, block: int = 1 << 20) -> DataFrame:
    """Links between components inside large crowds.

    A crowd is cut into blocks of about ``block`` shingles, and every two
    blocks meet in one task, so no task grows with the crowd.
    """
    blocks = F.ceil(F.col("weight") / block)
    met = (
        members.withColumn("own", F.pmod(F.xxhash64("digest"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("band", "digest", "root", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    full = met.join(items, "digest")
    return full.groupBy("band", "i", "j").applyInArrow(
        lambda table: _block_links(table, similarity), columns(a=T.BinaryType(), b=T.BinaryType())).distinct()


def _block_links(table: pa.Table, similarity: float) -> pa.Table:
    """Links that connect different components among the texts of one block pair.

    A pair that shares several bands is compared in the first of them only.
    """
    table = table.combine_chunks()
    n, band = table.num_rows, table["band"][0].as_py()
    crossing = table["i"][0] != table["j"][0]
    names, own = table["digest"].to_pylist(), table["own"].to_numpy()
    root = np.unique(np.array([x.hex() for x in table["root"].to_pylist()]), return_inverse=True)[1]
    lists = table["items"].chunk(0) if table["items"].num_chunks else pa.array([], pa.list_(pa.int32()))
    flat, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)])
    bands = table["bands"].chunk(0).flatten().to_numpy().reshape(n, -1)
    links = []
    for u in np.flatnonzero(root != np.bincount(root).argmax()):
        shared = bands == bands[u]
        try_ = (root != root[u]) & (bands[u][shared.argmax(axis=1)] == band) & (
            np.minimum(sizes, sizes[u]) >= similarity * np.maximum(sizes, sizes[u]))
        if crossing:
            try_ &= own != own[u]
        others = np.flatnonzero(try_)
        if not len(others):
            continue
        mine = np.sort(flat[starts[u]:starts[u + 1]])
        theirs = flat[np.repeat(starts[others] - np.cumsum(sizes[others]) + sizes[others], sizes[others])
                      + np.arange(sizes[others].sum())]
        at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
        common = np.add.reduceat((mine[at] == theirs).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        for v in others[common >= similarity * (sizes[u] + sizes[others] - common)]:
            if root[v] != root[u]:
                links.append((max(names[u], names[v]), min(names[u], names[v])))
                root[root == root[v]] = root[u]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def near_duplicates(documents: DataFrame, similarity: float = 0.8, crowd: int = 32) -> DataFrame:
    """Groups of near-duplicate texts: one row per document.

    Returns ``doc_id``, ``class_id`` (smallest id in the group), ``class_size``
    (rows), ``kept`` (one row of each group, that with the smallest id) and
    ``digest`` (MD5 of the text).  Two texts are linked when the weighted
    Jaccard similarity of their shingles reaches ``similarity``; groups are the
    connected texts.  Identical texts always share a group, null counting as
    empty; texts without words are linked to nothing else.  Of rows repeated
    with one id and text, all carry the same values.  Other columns are ignored.
    """
    texts = documents.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"), "text")
    schema = T.StructType([*texts.schema.fields[:2], *SIGNED])
    signed = stored(texts.mapInArrow(_sign, schema), "signatures")
    nodes = signed.select("digest", F.size("items").alias("n"), F.explode("bands").alias("band")).distinct()
    crowds = nodes.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    members = stored(nodes.join(crowds, "band"), "band-members")
    candidates = members.select("digest").distinct()
    items = stored(signed.select("digest", "items", "bands").join(candidates, "digest", "left_semi").dropDuplicates(["digest"]),
                   "shingle-sets")

    met = members.groupBy("digest").agg(F.sum("crowd").alias("met"))
    pivots = members.join(met, "digest").groupBy("band").agg(F.max(F.struct("met", "digest", "n")).alias("pivot"))
    alike = lambda n, m: F.least(n, m) >= similarity * F.greatest(n, m)  # a longer text cannot overlap enough
    pairs = members.join(pivots, "band").where(
        (F.col("digest") != F.col("pivot.digest")) & alike(F.col("n"), F.col("pivot.n")))
    tested = stored(_pairs(pairs, F.col("digest"), F.col("pivot.digest")), "pivot-pairs")
    links = stored(verified(tested, items, similarity), "pivot-links")
    groups = connected(links)

    apart = _apart(members, groups)
    small = apart.where(F.col("crowd") <= crowd)
    other = small.select("band", F.col("digest").alias("other"), F.col("n").alias("m"), F.col("root").alias("far"))
    pairs = small.join(other, "band").where(
        (F.col("digest") > F.col("other")) & (F.col("root") != F.col("far")) & alike(F.col("n"), F.col("m")))
    pairs = stored(_pairs(pairs, F.col("digest"), F.col("other")).join(tested, ["a", "b"], "left_anti"), "pairs")
    groups = connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(
        verified(pairs, items, similarity)))

    large = _apart(members.where(F.col("crowd") > crowd), groups)
    found = stored(_within_crowds(large, items, similarity), "crowd-links")
    if not found.isEmpty():
        groups = connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(found))

    grouped = signed.select("doc_id", "digest").join(groups, F.col("digest") == F.col("node"), "left").select(
        "doc_id", "digest", F.coalesce("root", "digest").alias("root"))
    grouped = stored(grouped, "grouped")
    classes = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"),
                                          F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first"))
    return grouped.join(classes, "root").select(
        "doc_id", "class_id", "class_size",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))).alias("kept"),
        "digest")


def _pairs(pairs: DataFrame, one, two) -> DataFrame:
    return pairs.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct()


def keep_one_of_each(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text :func:`near_duplicates` kept, with all their columns.

    Texts are taken as distinct already; copies of a kept text stay.
    """
    dropped = groups.groupBy(F.col("digest").alias("_dropped")).agg(F.bool_or("kept").alias("_any")).where("not _any")
    return documents.join(dropped, F.unhex(F.md5(F.coalesce("text", F.lit("")))) == F.col("_dropped"), "left_anti")
