"""Language identification with interpolated Kneser-Ney character models.

One character n-gram model per language is trained from a bounded sample of
labelled documents (``per_language`` documents each, whole texts).  Counting
runs on Spark; the smoothed probabilities are kept as sorted arrays of n-gram
hashes with one column per language, so a single binary search serves all
languages.  A document goes to the language with the lowest cross-entropy per
character.  It is rejected when that cross-entropy lies above what calibration
documents of the language show at its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from millrun.llm.batches import codepoints, columns, slices

BITS = 12  # bits of one character's hash; a key holds up to five characters
UNKNOWN = "und"
PREDICTED = columns(lang_pred=T.StringType(), score=T.DoubleType(), cross_entropy=T.DoubleType(),
                    n_letters=T.LongType(), accepted=T.BooleanType())

_letters: dict[str, np.ndarray] = {}


def character_hashes() -> np.ndarray:
    """Hash of each code point in lower case; 0 for characters that are not letters."""
    if "table" not in _letters:
        table = np.zeros(0x110000, np.uint64)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                table[i] = 1 + (ord(low) if len(low) == 1 else i) * 2654435761 % 2**32 % (2**BITS - 1)
        _letters["table"] = table
    return _letters["table"]


def grams(text: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram key at each letter or word end, its row, and the letters per row.

    Runs of other characters count as one word end (0); a text starts with one.
    """
    points, lengths = codepoints(text)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    codes = character_hashes()[points]
    letters = np.bincount(rows[codes > 0], minlength=len(lengths))
    first = np.ones(len(rows), bool)
    first[1:] = rows[1:] != rows[:-1]
    before = np.concatenate([[np.uint64(0)], codes[:-1]])
    before[first] = 0
    keep = (codes > 0) | (before > 0)
    codes, rows = codes[keep], rows[keep]
    keys = codes.copy()
    for k in range(1, order):
        same = np.zeros(len(codes), bool)
        same[k:] = rows[k:] == rows[:-k]
        keys[k:] |= np.where(same[k:], codes[:-k], np.uint64(0)) << np.uint64(BITS * k)
    return keys, rows, letters


@dataclass
class Model:
    """Per order: sorted n-gram keys with log2 probabilities, and sorted contexts with log2 back-off weights."""

    languages: list[str]
    order: int
    probabilities: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray | None = None  # per language: mean cross-entropy, document spread, character spread

    def cross_entropy(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character for each row and language, and the letters per row."""
        keys, rows, letters = grams(text, self.order)
        total = np.zeros((len(letters), len(self.languages)))
        for a in range(0, len(keys), 1 << 20):
            bits = self._bits(keys[a:a + (1 << 20)])
            at = rows[a:a + (1 << 20)]
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(at, weights=bits[:, k], minlength=len(letters))
        return total / np.maximum(1, np.bincount(rows, minlength=len(letters)))[:, None], letters

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros((len(keys), len(self.languages)), np.float32)
        open_, left = np.arange(len(keys)), keys
        for n in range(self.order, 0, -1):
            known, table = self.probabilities[n - 1]
            at = np.minimum(np.searchsorted(known, left), len(known) - 1)
            hit = known[at] == left
            out[open_[hit]] -= table[at[hit]]
            open_, left = open_[~hit], left[~hit]
            if not len(left):
                return out
            contexts, weights = self.backoffs[n - 1]
            history = left >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(contexts, history), len(contexts) - 1)
            out[open_] -= np.where((contexts[at] == history)[:, None], weights[at], 0)
            left = left & np.uint64((1 << BITS * (n - 1)) - 1)
        out[open_] += BITS  # a character that no language has: uniform over the hash
        return out


def kneser_ney(counts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], order: int) -> Model:
    """Interpolated Kneser-Ney from each language's distinct n-grams of the highest order and their counts.

    Lower orders count the distinct characters that precede an n-gram.  One
    discount per order, n1 / (n1 + 2 n2), comes from the n-grams seen once and twice.
    """
    levels = []
    for keys, n in counts:
        levels.append([(keys, n.astype(float))])
        for k in range(order - 1, 0, -1):
            short, seen = np.unique(levels[-1][0][0] & np.uint64((1 << BITS * k) - 1), return_counts=True)
            levels[-1].insert(0, (short, seen.astype(float)))
    probabilities, backoffs = [], []
    for n in range(1, order + 1):
        union = np.unique(np.concatenate([level[n - 1][0] for level in levels]))
        contexts = np.unique(union >> np.uint64(BITS))
        p = np.zeros((len(union), len(languages)))
        gamma = np.ones((len(contexts), len(languages)))
        place = np.searchsorted(contexts, union >> np.uint64(BITS))
        if n == 1:
            lower = np.full((len(union), len(languages)), 2.0**-BITS)
        else:
            shorter, table = probabilities[-1]
            lower = 2.0 ** table[np.searchsorted(shorter, union & np.uint64((1 << BITS * (n - 1)) - 1))]
        for k, level in enumerate(levels):
            keys, seen = level[n - 1]
            if len(keys):
                once, twice = (seen == 1).sum(), (seen == 2).sum()
                discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
                at = np.searchsorted(union, keys)
                total = np.bincount(place[at], weights=seen, minlength=len(contexts))
                kinds = np.bincount(place[at], minlength=len(contexts))
                some = total > 0
                gamma[some, k] = discount * kinds[some] / total[some]
                p[at, k] = (seen - discount) / total[place[at]]
        p += gamma[place] * lower
        probabilities.append((union, np.log2(p).astype(np.float32)))
        backoffs.append((contexts, np.log2(gamma).astype(np.float32)))
    return Model(languages, order, probabilities, backoffs)


def _counter(order: int):
    def run(batches):
        for batch in slices(batches, "text"):
            keys, rows, _ = grams(batch.column("text"), order)
            langs, code = np.unique(batch.column("lang").to_pandas().to_numpy(str), return_inverse=True)
            for k, lang in enumerate(langs):
                found, n = np.unique(keys[code[rows] == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()),
                                                  "key": found.astype(np.int64), "n": n.astype(np.int64)})
    return run


def train(labelled: DataFrame, order: int = 4, per_language: int = 1000, spare: float = 2.0) -> Model | None:
    """Train on rows with ``text`` and ``lang``; None when no labelled text has a letter.

    About ``per_language`` distinct texts of each language are used, chosen by
    a hash of the text (all where there are fewer, and always one), and as many
    others set the rejection limits: ``spare`` times the largest deviation they
    show.  Copies count once, so they neither crowd a language out nor swell
    the sample, which bounds what reaches the driver and the size of the model.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.select("lang", "text", draw.alias("draw")).where("lang is not null and text is not null")
    found = rows.select("lang", "draw").distinct().groupBy("lang").agg(F.count("draw").alias("n"), F.min("draw").alias("least"))
    sizes = {r.lang: (per_language / r.n, r.least) for r in found.collect()}
    if not sizes:
        return None
    limits = F.element_at(F.create_map(*[
        x for lang, (share, least) in sizes.items()
        for x in (F.lit(lang), F.struct(F.lit(share).alias("share"), F.lit(least).alias("least")))]), F.col("lang"))
    rows = rows.withColumn("_l", limits).select("lang", "text", "draw", "_l.share", "_l.least")
    counts = (
        rows.where("draw < share or draw = least").select("lang", "text").distinct()
        .mapInArrow(_counter(order), "lang string, key long, n long")
        .groupBy("lang", "key").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if not len(counts):
        return None
    languages = sorted(counts["lang"].unique())
    tables = []
    for lang in languages:
        own = counts[counts["lang"] == lang].sort_values("key")
        tables.append((own["key"].to_numpy().astype(np.uint64), own["n"].to_numpy()))
    model = kneser_ney(tables, languages, order)
    others = rows.where("draw >= least(share, 0.5) and draw < 2 * share").select("lang", "text").distinct()
    seen = identify(others, model, keep=("lang",)).where("lang = lang_pred").select(
        "lang", "cross_entropy", "n_letters").toPandas()
    model.limits = calibrated(seen, languages, spare)
    return model


def calibrated(seen: pd.DataFrame, languages: list[str], spare: float) -> np.ndarray:
    """Per language: the mean cross-entropy and the deviation allowed to a text, times the root of its letters."""
    limits = np.full((len(languages), 2), np.inf)
    for k, lang in enumerate(languages):
        own = seen[seen["lang"] == lang]
        if len(own):
            weight = own["n_letters"].to_numpy(float)
            mean = np.average(own["cross_entropy"], weights=weight)
            off = (own["cross_entropy"].to_numpy() - mean) * np.sqrt(np.minimum(weight, 400))
            limits[k] = mean, spare * max(off.max(), 10.0)
    return limits


def identify(documents: DataFrame, model: Model | None, keep=("doc_id",)) -> DataFrame:
    """Predicted language of each document from its whole text alone.

    Returns the ``keep`` columns with ``lang_pred``, ``score`` (the best
    language's share of the per-character likelihoods, 0 to 1),
    ``cross_entropy`` (bits per character), ``n_letters`` and ``accepted``
    (false where the text fits no language).  ``keep`` columns with these
    names are replaced.  A text that is null or has no letter gets ``und``,
    score 0 and is not accepted, as does every text when there is no model.
    """
    carried = [c for c in dict.fromkeys(keep) if c not in PREDICTED.names]
    frame = documents.select(*dict.fromkeys([*carried, "text"]))
    schema = T.StructType([*(f for f in frame.schema if f.name in carried), *PREDICTED])
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kinds = to_arrow_schema(PREDICTED)

    def run(batches):
        model = shared.value
        for batch in slices(batches, "text", 2 << 20):
            n = batch.num_rows
            if model:
                bits, letters = model.cross_entropy(batch.column("text"))
            else:
                bits, letters = np.zeros((n, 1)), np.zeros(n, np.int64)
            some, best = letters > 0, bits.argmin(axis=1)
            low = bits[np.arange(n), best]
            score = np.where(some, 1 / np.exp2(low[:, None] - bits).sum(axis=1), 0.0)
            accepted = some.copy()
            if model and model.limits is not None:
                mean, off = model.limits[best].T
                accepted &= ~((low - mean) * np.sqrt(np.minimum(letters, 400)) > off)
            names = np.array([*(model.languages if model else []), UNKNOWN], object)
            new = names[np.where(some, best, -1)], score, low, letters, accepted
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), *(pa.array(x, k.type) for x, k in zip(new, kinds))],
                [*carried, *kinds.names])

    return frame.mapInArrow(run, schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents never learned from: CRC-32 of the id as text leaves remainder 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
