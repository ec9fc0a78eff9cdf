"""Structured Streaming jobs that keep analyses current as extract rows arrive.

Every job writes each micro-batch's contribution to a batch log: a Parquet
table partitioned by batch id and written with dynamic partition overwrite.
A micro-batch replayed after a failure (Spark re-runs uncommitted batches
with the same id) overwrites its own partition instead of adding to it, so
together with the stream checkpoint each arriving row counts exactly once and
a stopped job resumes without loss or double counting.  Final tables are
read from the log (merge on read) and can be compacted into a stored table.
"""

from millrun.sources.batchlog import BatchLog
from millrun.streaming.jobs import (
    DailyDemandStream,
    NetBlocksStream,
    OperationStatesStream,
    RawIngestStream,
    ScheduleUpsertStream,
    ShippedByStatusStream,
    WriteDownsStream,
)

__all__ = [
    "BatchLog",
    "DailyDemandStream",
    "NetBlocksStream",
    "OperationStatesStream",
    "RawIngestStream",
    "ScheduleUpsertStream",
    "ShippedByStatusStream",
    "WriteDownsStream",
]
