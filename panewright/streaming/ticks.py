"""Heartbeats (ticks): timestamp-only rows that advance the watermark.

A watermark only advances when rows arrive, so a stream would never close its final windows, or any
window while idle. Heartbeats are unioned into the stream to advance it and filtered out afterwards.
They never advance it past the last open window, so the windows of later input are unaffected.
"""

import uuid
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    spark_partition_id,
    timestamp_micros,
    when,
)

from panewright.functions.clock import ARRIVAL_COL
from panewright.storage import StagingFolder, SharedPath

IS_HEARTBEAT = "_is_tick"


class HighWaterMark:
    """Tracks the maximum value recorded across runs, persisting each value as a file."""

    _FILES_KEPT = 3

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._own: deque[StagingFolder] = deque()

    def value(self) -> int | None:
        prefixes = (name.partition("_")[0] for name in self.folder.names())
        return max(map(int, filter(None, prefixes)), default=None)

    def note(self, value: int, tick: int | None = None) -> None:
        """Record `value`. If the folder is a heartbeat source, `tick` is the timestamp to emit."""
        self._own.append(staging := StagingFolder(self.folder))
        staging.path.write_line(str(value if tick is None else tick))
        staging.publish(self.folder / f"{value}_{uuid.uuid4().hex}")
        if len(self._own) > self._FILES_KEPT:
            self._own.popleft().discard()

    def raise_to(self, value: int | None, tick: int | None = None) -> None:
        """Record `value` if it exceeds the current high-water mark."""
        current = self.value()
        if value is not None and (current is None or value > current):
            self.note(value, tick)


def with_heartbeats(df: DataFrame, heartbeats: HighWaterMark) -> DataFrame:
    """Union the stream `df` with one row per time in `heartbeats`, flagged by `IS_HEARTBEAT`."""
    heartbeats.folder.make_folder()
    raw_df = df.sparkSession.readStream.text(
        heartbeats.folder.uri, recursiveFileLookup=True
    )
    heartbeat_df = raw_df.select(
        timestamp_micros(col("value").cast("long")).alias(ARRIVAL_COL)
    )
    # Micro-batches with and without heartbeats must have the same schema, or Spark rejects the
    # state as incompatible. So force non-nullable columns to be nullable.
    non_nullable_cols = (field.name for field in df.schema if not field.nullable)
    nullable_exprs = {
        name: when(isnotnull(ARRIVAL_COL), col(name)) for name in non_nullable_cols
    }
    return df.withColumns({**nullable_exprs, IS_HEARTBEAT: lit(False)}).unionByName(
        heartbeat_df.withColumn(IS_HEARTBEAT, lit(True)), allowMissingColumns=True
    )


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Remove the rows and flag added by `with_heartbeats`, after the watermark has seen them."""
    # The second condition is always false but nondeterministic, which blocks predicate pushdown:
    # neither this filter nor a later one is pushed below the watermark.
    return df.where(~col(IS_HEARTBEAT) | (spark_partition_id() < 0)).drop(IS_HEARTBEAT)
