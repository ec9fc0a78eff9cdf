"""Counting each business item once.

Several extracts repeat an item as exact copies (the key columns determine the
row).  ``one_row_per_key`` keeps one copy per key with a distinct aggregation
that combines map-side, so a key with many copies costs one partial group per
task rather than one hot shuffle partition.
"""

from pyspark.sql import DataFrame


def one_row_per_key(df: DataFrame, keys, cols=None) -> DataFrame:
    """One row per ``keys`` value; ``cols`` (default all) must be functions of the key."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*cols).dropDuplicates(list(keys))
