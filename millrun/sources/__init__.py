"""Sources and sinks: raw extracts (Parquet or ';'-separated text) and stored tables."""

from millrun.sources.extracts import read_csv_extract, read_extract, read_extracts
from millrun.sources.store import TableStore

__all__ = ["TableStore", "read_csv_extract", "read_extract", "read_extracts"]
