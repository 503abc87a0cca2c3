"""State persisted as tables between micro-batches.

Spark's state store sends all rows for a key to one task, so an order-dependent operator would have
to buffer them there. These operators run inside `foreachBatch` instead: the skew-resistant batch
operator is applied to the new rows plus the previous batch's state. Streaming and batch modes then
share one implementation and cannot diverge.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from panewright.functions.clock import ARRIVAL_COL
from panewright.operators.joins import null_safe_join
from panewright.storage import cached
from panewright.streaming.sinks import BatchFolder
from panewright.streaming.ticks import IS_HEARTBEAT

# Sentinel timestamps that sort before and after all input.
MIN_TIMESTAMP = -(2**63)
END = 2**63 - 1


class Progress(NamedTuple):
    """The watermark and the latest window close time seen so far, in microseconds."""

    watermark: int = MIN_TIMESTAMP
    last_close: int = MIN_TIMESTAMP


@dataclass
class StateTable:
    """State rows from the previous micro-batch, and the updated rows that replace them."""

    earlier: DataFrame | None
    lasting: bool
    kept: DataFrame | None = None

    def resume(self, new_df: DataFrame) -> DataFrame:
        """Union `new_df` with the previous state, if any."""
        return new_df if self.earlier is None else new_df.unionByName(self.earlier)

    def keep(self, df: DataFrame) -> None:
        self.kept = df


class BatchState(ExitStack):
    """The state that a step reads from earlier micro-batches and saves for the next one.

    `n_rows` is this micro-batch's row count and `first_arrival` is its earliest arrival time. With
    the defaults, a step treats its rows as the complete input.
    """

    def __init__(
        self,
        n_rows: int,
        first_arrival: int = END,
        before: Progress = Progress(),
        after: Progress = Progress(END),
        previous_tables: dict[str, DataFrame] | None = None,
    ):
        super().__init__()
        self.n_rows = n_rows
        self.before = before
        self.after = after
        self.tables: dict[str, StateTable] = {}
        self.stragglers: list[DataFrame] = []
        self._has_trailing_rows = first_arrival < before.watermark
        self._left_over = previous_tables or {}

    @property
    def closes_all(self) -> bool:
        """Whether all windows are closed after this micro-batch."""
        return self.after.watermark > self.after.last_close

    def table(self, name: str, lasting: bool = False) -> StateTable:
        """Register a state table. Unless `lasting` is set, it is dropped once all windows close.

        A step must register its tables in the same order in every micro-batch. Repeating a name
        creates a separate table, so a step can use the same operator twice.
        """
        if name in self.tables:
            name = f"{name}_{len(self.tables)}"
        self.tables[name] = StateTable(self._left_over.get(name), lasting)
        return self.tables[name]

    def admit(
        self,
        df: DataFrame,
        is_expired: Column,
        state_df: DataFrame | None = None,
        keys: Sequence[str] = (),
        has_conflict: Column | None = None,
    ) -> DataFrame:
        """Return the rows that do not change a published result, and record the rest as late.

        `state_df` has at most one row per key, and `has_conflict` compares an input row with it.
        If there is no match or the comparison is null, `is_expired` decides whether a row is late.
        """
        if not self._has_trailing_rows:
            return df
        candidates_df, is_late = df, is_expired
        if state_df is not None:
            candidates_df = self.enter_context(
                cached(null_safe_join(df, state_df, keys, "left"))
            )
            is_late = coalesce(has_conflict, is_expired)
        self.stragglers.append(candidates_df.where(is_late).select(df.columns))
        return candidates_df.where(~is_late).select(df.columns)

    def reused(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used by both the results and the state, if any state will be saved."""
        return self.enter_context(cached(df)) if self.kept_tables() else df

    def kept_tables(self) -> dict[str, StateTable]:
        return {
            name: t
            for name, t in self.tables.items()
            if t.lasting or not self.closes_all
        }

    def has_passed(self, timestamp: Column | str) -> Column:
        """Check whether the current watermark has passed `timestamp`."""
        return unix_micros(timestamp) < self.after.watermark

    def had_passed(self, timestamp: Column | str) -> Column:
        """Check whether the previous micro-batch's watermark had already passed `timestamp`."""
        return unix_micros(timestamp) < self.before.watermark


# Transforms the new rows of a micro-batch into the results to emit for that batch.
Step = Callable[[DataFrame, BatchState], DataFrame]


class BatchStateStore:
    """Atomically persists the progress and state tables of each micro-batch."""

    _SUMMARY = "summary.json"

    def __init__(self, folder: BatchFolder):
        self._folder = folder

    def open(
        self, batch_df: DataFrame, batch_id: int, last_close: Column, delay: int
    ) -> BatchState:
        """Build the state for a micro-batch of rows and heartbeats, given the watermark `delay`."""
        before, tables = self._load(batch_id - 1) if batch_id else (Progress(), {})
        is_data = ~col(IS_HEARTBEAT)
        arrival = unix_micros(ARRIVAL_COL)
        n_rows, first_arrival, *after = batch_df.agg(
            count_if(is_data),
            least(F.min(when(is_data, arrival)), lit(END)),
            greatest(F.max(arrival) - delay, lit(before.watermark)),
            greatest(
                F.max(when(is_data, unix_micros(last_close))), lit(before.last_close)
            ),
        ).first()
        # A retry must reuse the first attempt's progress, even if the delay has changed.
        is_retry = self._folder.batch(batch_id).exists()
        after = self._load(batch_id)[0] if is_retry else Progress(*after)
        return BatchState(n_rows, first_arrival, before, after, tables)

    def save(self, batch_id: int, state: BatchState) -> None:
        tables = {name: table.kept for name, table in state.kept_tables().items()}
        schemas = {name: df.schema.toDDL() for name, df in tables.items()}
        with self._folder.writing(batch_id) as staging:
            for name, df in tables.items():
                df.write.parquet((staging.path / name).uri)
            summary = {"progress": state.after, "tables": schemas}
            (staging.path / self._SUMMARY).write_line(json.dumps(summary))
        # Spark may replay this batch until it is committed, so retain the previous batch's state.
        self._folder.forget_before(batch_id - 1)

    def _load(self, batch_id: int) -> tuple[Progress, dict[str, DataFrame]]:
        folder = self._folder.batch(batch_id)
        summary = json.loads((folder / self._SUMMARY).read_line())
        tables = {
            name: folder.spark.read.schema(schema).parquet((folder / name).uri)
            for name, schema in summary["tables"].items()
        }
        return Progress(*summary["progress"]), tables
