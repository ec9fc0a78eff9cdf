"""Helpers shared by the text operators: stored intermediate tables and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrun.sources.store import work_root


def columns(**kinds) -> T.StructType:
    """A schema of nullable columns from names and types."""
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps survive lost executors without recomputing ``df``.
    """
    path = f"{work_root(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes at most; a longer value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def codepoints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of a string column as one array of code points, and the row lengths (null: 0)."""
    column = pc.fill_null(column, "")
    lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "".join(column.to_pylist())
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), lengths


def words_of(data: bytes, table: bytes) -> list[bytes]:
    """Words of a text's UTF-8 bytes after a byte translation that turns separators into spaces."""
    return data.translate(table).split()


def word_table() -> bytes:
    """Byte translation for words: A-Z become a-z; ASCII other than letters and digits becomes a space."""
    table = bytearray(range(256))
    for b in range(128):
        c = chr(b)
        table[b] = ord(c.lower()) if c.isalnum() else 32
    return bytes(table)


WORDS = word_table()


def where_annotated(documents: DataFrame, names: Iterable[str], annotate: Callable, condition) -> DataFrame:
    """The documents whose annotation meets ``condition``, with exactly their own columns.

    ``annotate(documents, keep)`` adds the columns ``names``; own columns with
    one of those names are put aside meanwhile, so none is lost.
    """
    aside = {c: f"_own_{c}" for c in documents.columns if c in set(names)}
    renamed = documents.withColumnsRenamed(aside)
    kept = annotate(renamed, renamed.columns).where(condition)
    return kept.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in documents.columns])
