"""Removal of byte strings that occur more than once in a corpus, by suffix arrays.

Every string of ``length`` bytes that also starts anywhere else is covered, in
all its occurrences.  Comparing every shard of a corpus with every other would
grow with the square of its size, so strings are dealt to shards by content:
each has an anchor, the smallest hash among its ``GRAM``-byte pieces, and equal
strings have equal anchors.  Neighbouring strings mostly share their anchor and
travel as one segment; segments whose anchor occurs once are dropped unseen.

A shard sorts its suffixes by Larsson-Sadakane refinement, gets their common
prefixes by Kasai's method and marks those of ``length`` bytes or more.  An
anchor with more segments than a shard holds is spread over several shards.
These are merged: strings that two of them share are found by fingerprint, and
each shard marks its own by binary search in the sorted list of those.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrun.llm.batches import columns, slices, stored
from millrun.llm.hashing import prefix_sums, scrambled, span_hashes

GRAM = 32
RANGE = columns(digest=T.BinaryType(), start=T.LongType(), end=T.LongType())


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, from running minima of blocks in both directions."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: (text number, start, number of strings, anchor)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    sums = prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(sums, at, at + GRAM)
    # The low bits hold the offset: of equal hashes the leftmost counts, and a repeat inside one text is a new anchor.
    low = np.uint64((1 << 31) - 1)
    place = _sliding_least((hashes & ~low) | at.astype(np.uint64), length - GRAM + 1)[:n] & low
    anchor = hashes[place.astype(np.int64)]
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)[:n]
    inside = (starts + sizes)[text] - np.arange(n) >= length
    new = np.ones(n + 1, bool)
    new[1:n] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    first, count = edges[:-1], np.diff(edges)
    use = inside[first]
    first, count = first[use], count[use]
    return text[first], first - starts[text[first]], count, anchor[first]


def _segments(length: int):
    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column("text")]
            text, start, count, anchor = segments(texts, length)
            yield pa.RecordBatch.from_pydict({
                "digest": batch.column("digest").take(pa.array(text)), "start": start, "n": count,
                "anchor": anchor.view(np.int64)})
    return run


def suffix_array(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order of all suffixes; a suffix stops at ``ends`` (its segment's end mark), and end marks all differ.

    Starts from seven bytes at once.  Each round sorts only groups that are still
    tied, by the ranks of what follows: as many as fit 63 bits, so the compared
    length doubles at least.
    """
    n = len(text)
    at = np.arange(n)
    marks = at == ends
    key = np.zeros(n, np.int64)
    for k in range(7):
        key <<= 9
        key[:n - k] |= np.where(at[:n - k] + k < ends[:n - k], text[k:].astype(np.int64) + 1, 0)
    key[marks] = np.arange(marks.sum())
    order = np.argsort(key)
    slots, sorted_keys, rank, depth = at, key[order], np.empty(n, np.int64), 7
    bits = n.bit_length()
    steps = 63 // bits
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = sorted_keys[1:] != sorted_keys[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        if not len(slots):
            return order
        own = order[slots]
        key = rank[own]
        for k in range(1, steps):
            key = (key << bits) | rank[np.minimum(own + k * depth, ends[own])]
        again = np.argsort(key)
        order[slots], sorted_keys = own[again], key[again]
        depth *= steps


def common_prefixes(text: np.ndarray, ends: np.ndarray, order: np.ndarray, lanes: int = 4096):
    """Each suffix's predecessor in the order and the bytes they share (Kasai: one less than the suffix before, or more).

    The text is walked in ``lanes`` stretches side by side, eight bytes per comparison.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(n + 1, np.uint64)
    for k in range(8):
        eight |= padded[k:k + n + 1] << np.uint64(8 * k) if k + n + 1 <= len(padded) else np.uint64(0)
    shared = np.zeros(n, np.int64)
    step = -(-n // lanes)
    reach = np.zeros(lanes, np.int64)
    for k in range(step):
        i = np.arange(lanes) * step + k
        i = i[i < n]
        j = before[i]
        most = np.where(j >= 0, np.minimum(ends[i] - i, ends[j] - j), 0)
        h = np.minimum(np.maximum(reach[:len(i)] - 1, 0), most)
        open_ = np.flatnonzero(h < most)
        while len(open_):
            differ = eight[i[open_] + h[open_]] ^ eight[j[open_] + h[open_]]
            low = differ & (~differ + np.uint64(1))
            h[open_] += np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
            open_ = open_[(differ == 0) & (h[open_] < most[open_])]
        h = np.minimum(h, most)
        shared[i] = h
        reach[:len(i)] = h
    return before, shared


def repeated_in(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the string of ``length`` bytes at each of its offsets occurs elsewhere in the pieces.

    Identical pieces enter the suffix array once; all their strings are repeated.
    """
    times = Counter(pieces)
    sizes = np.array([len(p) + 1 for p in times])
    text = np.frombuffer(b"\0".join(times) + b"\0", np.uint8)
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    before, shared = common_prefixes(text, ends, suffix_array(text, ends))
    found = shared >= length
    found[before[found]] = True
    marks = {p: x[:max(0, len(p) - length + 1)] | (times[p] > 1)
             for x, p in zip(np.split(found, np.cumsum(sizes)[:-1]), times)}
    return [marks[p] for p in pieces]


def _ranges(table: pa.Table, marks: list[np.ndarray], length: int) -> pa.Table:
    """Byte ranges covered by marked strings."""
    rows, starts, ends = [], [], []
    for row, (start, mark) in enumerate(zip(table["start"].to_pylist(), marks)):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mark.view(np.int8), [0]])))
        rows += [row] * (len(edges) // 2)
        starts += (start + edges[::2]).tolist()
        ends += (start + edges[1::2] + length - 1).tolist()
    return pa.table({"digest": table["digest"].combine_chunks().take(pa.array(rows, pa.int64())),
                     "start": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())})


def _fingerprints(piece: bytes, length: int) -> np.ndarray:
    data = np.frombuffer(piece, np.uint8)
    at = np.arange(len(data) - length + 1)
    return span_hashes(prefix_sums(data), at, at + length).view(np.int64)


def _merged_shards(spread: DataFrame, length: int) -> DataFrame:
    """Ranges that shards of one crowded anchor share with each other."""
    def prints(table):
        found = np.unique(np.concatenate([_fingerprints(p, length) for p in table["bytes"].to_pylist()]))
        return pa.table({"shard": pa.array([table["shard"][0].as_py()] * len(found), pa.int64()), "print": found})

    def marked(segments_, shared):
        known = np.sort(shared["print"].to_numpy())
        if not len(known):
            return RANGE_ARROW.empty_table()
        marks = []
        for piece in segments_["bytes"].to_pylist():
            own = _fingerprints(piece, length)
            marks.append(known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own)
        return _ranges(segments_, marks, length)

    own = stored(spread.groupBy("shard").applyInArrow(prints, "shard long, print long"), "fingerprints")
    several = own.groupBy("print").agg(F.count(F.lit(1)).alias("shards")).where("shards > 1")
    shared = own.join(several, "print").select("shard", "print")
    return spread.groupBy("shard").cogroup(shared.groupBy("shard")).applyInArrow(marked, RANGE)


RANGE_ARROW = pa.schema([("digest", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])


def _cut(batches):
    """Merge each text's ranges and digest what lies outside them."""
    for batch in batches:
        spans, digests = [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            merged: list[list[int]] = []
            for r in sorted(ranges, key=lambda r: r["start"]):
                if merged and r["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r["end"])
                else:
                    merged.append([r["start"], r["end"]])
            data, at, kept = text.as_buffer().to_pybytes(), 0, hashlib.sha256()
            for a, b in merged:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            spans.append([{"start": a, "end": b} for a, b in merged])
            digests.append(kept.hexdigest())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(spans, span), pa.array(digests, pa.string())],
                                         ["digest", "spans", "kept_sha256"])


def repeated_passages(documents: DataFrame, length: int = 200, shard_bytes: int = 2 << 20) -> DataFrame:
    """What to remove from each document so that no string of ``length`` bytes occurs twice.

    One row per document: ``doc_id``, ``n_bytes`` (UTF-8; null counts as
    empty), ``spans`` (maximal byte ranges to remove, in order) and
    ``kept_sha256`` (digest of the remaining bytes).  Strings are judged on the
    input, so every copy of a passage goes.  Texts that occur more than once go
    whole if they have ``length`` bytes.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    found = stored(texts.select("digest", "text").mapInArrow(
        _segments(length), "digest binary, start long, n long, anchor long"), "segments")
    place = F.xxhash64("digest", "start")
    repeated = found.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high"),
                                           F.sum(F.col("n") + length).alias("weight")).where("low != high")
    repeated = stored(repeated.select("anchor", "weight"), "repeated-anchors")
    shards = max(1, int((repeated.agg(F.sum("weight")).first()[0] or 0) // shard_bytes))
    parts = F.ceil(F.col("weight") / shard_bytes)
    shard = F.when(parts == 1, F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(
        -1 - F.abs(F.xxhash64("anchor", F.pmod(F.xxhash64("digest", "start"), parts)) % (1 << 62)))
    wanted = (
        found.join(repeated, "anchor").select("digest", "start", "n", shard.alias("shard")).distinct()
        .groupBy("digest").agg(F.collect_list(F.struct("start", "n", "shard")).alias("pieces"))
    )
    distinct = texts.groupBy("digest").agg(F.first("text").alias("text"))
    chosen = stored(distinct.join(wanted, "digest"), "texts-with-candidates")
    piece = F.transform("pieces", lambda p: F.struct(
        p.shard.alias("shard"), p.start.alias("start"),
        F.substring(F.col("text").cast("binary"), (p.start + 1).cast("int"), (p.n + length - 1).cast("int")).alias("bytes")))
    dealt = chosen.select("digest", F.explode(piece).alias("p")).select("digest", "p.*")

    def within(table):
        return _ranges(table, repeated_in(table["bytes"].to_pylist(), length), length)

    ranges = dealt.groupBy("shard").applyInArrow(within, RANGE)
    if repeated.where(parts > 1).limit(1).count():
        ranges = ranges.union(_merged_shards(dealt.where("shard < 0"), length))
    ranges = ranges.groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    cuts = stored(chosen.select("digest", "text").join(ranges, "digest").mapInArrow(
        _cut, "digest binary, spans array<struct<start:long,end:long>>, kept_sha256 string"), "cuts")

    slim = stored(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"),
                               F.sha2("text", 256).alias("whole")), "text-sizes")
    copies = slim.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    all_ = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    every = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    none = F.array().cast("array<struct<start:long,end:long>>")
    return slim.join(copies.join(cuts, "digest", "left"), "digest").select(
        "doc_id", "n_bytes", F.when(all_, every).otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(all_, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "whole")).alias("kept_sha256"))
