"""Readers of raw ERP extracts.

Extracts arrive either as Parquet (one ``<name>.parquet`` per table under a
folder) or as ``;``-separated text with a header.  Text is read with every
column as a string and no type guessing, so codes keep their leading zeros.
"""

from pyspark.sql import DataFrame, SparkSession

from millrun.sources import specs


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw Parquet extract ``<folder>/<name>.parquet``."""
    return spark.read.parquet(extract_path(folder, name))


def read_extracts(spark: SparkSession, folder: str, names=specs.EXTRACTS) -> dict:
    """Read several raw Parquet extracts into a name -> DataFrame mapping (lazily)."""
    return {n: read_extract(spark, folder, n) for n in names}


def read_csv_extract(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read ``;``-separated text with a header, every column as text.

    Empty fields load as NULL; any other value loads byte for byte, spaces
    included (no trimming; a quoted field loses its quotes, and a doubled quote
    inside it is one).  Files
    are split across tasks; pass ``multiline=True`` only for extracts whose
    quoted fields hold line breaks (each file is then read by one task).
    """
    return (
        spark.read.format("csv")
        .option("header", "true")
        .option("sep", ";")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .load(path)
    )
