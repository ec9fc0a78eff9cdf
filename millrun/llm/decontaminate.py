"""Benchmark decontamination with an Aho-Corasick automaton.

Benchmark items become windows of consecutive normalised words.  One
automaton over all windows scans each document once; matches are mapped back
to word positions and, where asked for, to character offsets of the original
text.  A benchmark larger than ``block_bytes`` is scanned in blocks, one narrow
pass each, so neither the driver nor a task holds more than one block.
Documents are never shuffled.
"""

from __future__ import annotations

import math
import re
import uuid

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from millrun.llm.batches import WORDS, columns, slices, words_of

# A word in the original text: letters and digits of ASCII, and every other character beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = columns(n_words=T.LongType(), n_hit=T.LongType(), items=T.ArrayType(T.StringType()),
                spans=T.ArrayType(columns(start=T.LongType(), end=T.LongType())))
STATE = columns(_runs=T.BinaryType(), _items=T.ArrayType(T.StringType()))

_automata: dict = {}


def windows_of(items, size: int) -> dict[str, tuple[int, set]]:
    """Windows of ``size`` words (shorter items: the whole item) with their word count and item ids."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = words_of((text or "").encode("utf-8", "surrogatepass"), WORDS)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            part = words[i:i + size]
            key = b" ".join((b"", *part, b"")).decode("latin-1")
            windows.setdefault(key, (len(part), set()))[1].add(item)
    return windows


def automaton_of(windows: dict[str, tuple[int, set]]):
    found = ahocorasick.Automaton()
    for key, (n, items) in windows.items():
        found.add_word(key, (n, tuple(items)))
    if windows:
        found.make_automaton()
    return found


def match(automaton, data: bytes) -> tuple[int, np.ndarray, set]:
    """Number of words, covered word runs as (start, end) pairs, and matched items of one text."""
    words = words_of(data, WORDS)
    runs, items = [], set()
    if words and len(automaton):
        line = b" ".join((b"", *words, b""))
        matches = list(automaton.iter(line.decode("latin-1")))
        if matches:
            spaces = np.cumsum(np.frombuffer(line, np.uint8) == 32)
            for end, (n, ids) in matches:
                last = int(spaces[end]) - 1
                runs.append((last - n, last))
                items.update(ids)
    return len(words), np.array(runs, np.int64).reshape(-1, 2), items


def merged(runs: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching runs joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(map(tuple, runs.tolist())):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def spans_in(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Character offsets, in the original text, of runs of words."""
    places = [m.span() for m in WORD.finditer(text)] if runs else []
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]


def scan(documents: DataFrame, benchmark: DataFrame, window: int = 13, keep=("doc_id",),
         block_bytes: int = 16 << 20) -> DataFrame:
    """Words of each document that lie in a window of some benchmark item.

    Returns one row per document with the ``keep`` columns and ``n_words``,
    ``n_hit``, ``items`` (sorted ids of the items found) and ``spans``
    (character ranges of the covered words in the original text).  ``keep``
    columns with one of these names are replaced.  A null or empty text has no
    words; an item without words matches nothing; an item without an id counts
    for hits but is not listed.
    """
    carried = [c for c in dict.fromkeys(keep) if c not in FOUND.names]
    frame = documents.select(*dict.fromkeys([*carried, "text"]))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for k in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        shared = documents.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in part.collect()])
        last = k == blocks - 1
        passed = [f for f in frame.schema if f.name not in STATE.names and (f.name in carried or not last)]
        names = [f.name for f in passed]
        schema = T.StructType([*passed, *(FOUND if last else STATE)])
        frame = frame.mapInArrow(_scanner(shared, uuid.uuid4().hex, window, names, last), schema)
    return frame


def _scanner(shared, key: str, window: int, passed: list[str], last: bool):
    """A pass over one block of items: earlier passes' runs and items come in and go out as two extra columns."""
    kinds = to_arrow_schema(FOUND if last else STATE)

    def run(batches):
        if key not in _automata:  # a Python worker serves many tasks
            _automata.clear()
            _automata[key] = automaton_of(windows_of(shared.value, window))
        for batch in slices(batches, "text"):
            names = batch.schema.names
            before = batch.column("_runs").to_pylist() if "_runs" in names else [b""] * batch.num_rows
            known = batch.column("_items").to_pylist() if "_items" in names else [[]] * batch.num_rows
            rows = []
            for text, old, ids in zip(batch.column("text"), before, known):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                n, runs, found = match(_automata[key], data)
                runs = merged(np.concatenate([np.frombuffer(old, np.int64).reshape(-1, 2), runs]))
                found = sorted({*ids, *(i for i in found if i is not None)})
                if last:
                    spans = spans_in(data.decode("utf-8", "replace"), runs)
                    rows.append((n, sum(b - a for a, b in runs), found, spans))
                else:
                    rows.append((np.array(runs, np.int64).tobytes(), found))
            new = [pa.array(values, kind.type) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), *new], [*passed, *kinds.names])

    return run


def contaminated(share: int = 20):
    """True where covered words make up at least one in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))

