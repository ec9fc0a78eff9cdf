"""Whole-number vectors made from embeddings, and sums over them that stay small on their way to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = "row int, place int, total {}"


def finite(vector: str | Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))


def whole(vector: str | Column, scale: int, limit: int | None = None) -> Column:
    """``floor(scale * entry)`` of every entry as a long; entries beyond ``limit`` either way become the limit."""
    def entry(c):
        x = F.floor(c.cast("double") * F.lit(float(scale)))
        return x if limit is None else F.greatest(F.least(x, F.lit(limit)), F.lit(-limit))

    return F.transform(vector, entry)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cells(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A matrix as rows of (row, place, total), without its zeros."""
    row, place = np.nonzero(sums)
    if len(row):
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[row, place])],
            ["row", "place", "total"])


def added_up(parts: DataFrame, shape: tuple[int, int]) -> list[list]:
    """The sum of all tasks' matrices; whole numbers are added exactly, beyond the range of a long.

    Spark adds the cells, so the driver gets one matrix, whatever the number of tasks.
    """
    exact = parts.schema["total"].dataType.simpleString() == "bigint"
    total = F.sum(F.col("total").cast("decimal(38,0)") if exact else F.col("total"))
    sums = [[0] * shape[1] for _ in range(shape[0])]
    for r in parts.groupBy("row", "place").agg(total.alias("total")).collect():
        sums[r.row][r.place] = int(r.total) if exact else r.total
    return sums
