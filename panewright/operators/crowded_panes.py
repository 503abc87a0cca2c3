"""Pane assignment for skewed windows that have too many rows for a single task.

Pane boundaries depend only on the row count at each arrival timestamp (an *instant*). Rows are
counted per instant, and a single pass over a window's counts maps each instant to its panes. The
rows themselves are then assigned to those panes in parallel, partitioned by instant.

Panes fill sequentially until a timer expires, so the pass handles a whole run of instants per step.
The number of steps scales with the window length divided by the delay, not with the row count.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from panewright.functions.clock import MICROS_PER_SECOND, floor_div
from panewright.operators.triggers import Trigger

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_LIMIT = 2**61
_ALLOCATION_COLUMNS = ("first_pane", "first_ends", "others_take")


@dataclass
class PaneAllocator:
    """Tracks the state of the latest pane for one key and window across runs of instants."""

    end_us: int
    count: int
    delay_us: int
    require_both: bool
    late_count: int
    index: int = -1
    opened_us: int = 0
    held: int = 0
    dealt: int = 0

    def deal(
        self, arrivals: Sequence[int], running_counts: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Allocate the next instants to panes, given the window's running row count at each.

        Yields one tuple per run: the number of instants, the pane index of the first row, the row
        number of the run's last row in that pane, and the capacity of each subsequent pane.
        """
        start = 0
        while start < len(arrivals):
            now_us = arrivals[start]
            if not self.held or self._has_fired(now_us):
                self.index, self.opened_us, self.held = self.index + 1, now_us, 0
            is_late = now_us >= self.end_us
            deadline = self.opened_us + self.delay_us
            capacity, stop = self.late_count, len(arrivals)
            if not is_late:
                capacity = self.count
                stop = bisect_left(arrivals, min(deadline, self.end_us), start + 1)

            last_row = running_counts[stop - 1]
            first_pane_end = min(last_row, self.dealt + capacity - self.held)
            if self.require_both and not is_late:
                first_pane_end = first_pane_end if now_us >= deadline else last_row
                capacity = _NO_LIMIT
            yield stop - start, self.index, first_pane_end, capacity

            self.held += first_pane_end - self.dealt
            if last_row > first_pane_end:
                n_full_panes, remainder = divmod(
                    last_row - first_pane_end - 1, capacity
                )
                self.index, self.held = self.index + n_full_panes + 1, remainder + 1
                self.opened_us = arrivals[
                    bisect_right(running_counts, last_row - self.held)
                ]
            start, self.dealt = stop, last_row

    def _has_fired(self, now_us: int) -> bool:
        if now_us >= self.end_us:
            return self.held >= self.late_count or self.opened_us < self.end_us
        is_full = self.held >= self.count
        is_due = now_us >= self.opened_us + self.delay_us
        return (is_full and is_due) if self.require_both else (is_full or is_due)


def cut_crowded(rows: DataFrame, group: list[str], trigger: Trigger) -> DataFrame:
    """Aggregate rows with columns `group`, `arrival_us`, `seq` and `amount` to one row per pane."""
    rows = rows.select(struct(*group, "arrival_us").alias("instant"), "seq", "amount")
    running_window = (
        Window.partitionBy("instant")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_number = col("rows_before") + col("rank")
    overflow_index = row_number - col("first_ends") - 1
    pane_offset = when(
        overflow_index >= 0, floor_div(overflow_index, col("others_take")) + 1
    )
    return (
        rows.join(_allocate_panes_by_instant(rows, group, trigger), "instant")
        .withColumns(
            {
                "rank": F.count("*").over(running_window),
                "sum": F.sum("amount").over(running_window),
            }
        )
        .select("*", "instant.*")
        .groupBy(
            *group, (col("first_pane") + pane_offset.otherwise(0)).alias("pane_index")
        )
        .agg(
            F.min("arrival_us").alias("first_us"),
            F.max("arrival_us").alias("last_us"),
            F.count("*").alias("n_rows"),
            F.sum("amount").alias("total"),
            F.max(row_number).alias("running_rows"),
            max_by(col("total_before") + col("sum"), row_number).alias("running_total"),
        )
    )


def _allocate_panes_by_instant(
    rows: DataFrame, group: list[str], trigger: Trigger
) -> DataFrame:
    """Return the pane allocation and the window's preceding count and total for each `instant`."""
    trigger_args = (
        trigger.count or _NO_LIMIT,
        trigger.delay * MICROS_PER_SECOND if trigger.delay else _NO_LIMIT,
        trigger.require_both,
        trigger.late_count or _NO_LIMIT,
    )

    def allocate_panes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allocator = None
        for batch in filter(len, batches):
            window_ends, arrivals, n_rows, rows_before = (
                batch[name].to_numpy()
                for name in ("end_us", "arrival_us", "n_rows", "rows_before")
            )
            arrivals = memoryview(arrivals)
            running_counts = memoryview(rows_before + n_rows)
            allocations = []
            group_bounds = np.union1d(np.flatnonzero(rows_before == 0), [0, len(batch)])
            for start, stop in pairwise(group_bounds.tolist()):
                if rows_before[start] == 0:
                    allocator = PaneAllocator(int(window_ends[start]), *trigger_args)
                allocations += allocator.deal(
                    arrivals[start:stop], running_counts[start:stop]
                )
            run_lengths, *columns = np.array(allocations, np.int64).T
            for name, values in zip(_ALLOCATION_COLUMNS, columns):
                batch = batch.append_column(
                    name, pa.array(np.repeat(values, run_lengths))
                )
            yield batch

    running_window = Window.partitionBy(*group).orderBy("arrival_us")
    instants = (
        rows.groupBy("instant")
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("total"))
        .select("*", "instant.*")
        .repartition(*group)
        .withColumn("rows_before", F.sum("n_rows").over(running_window) - col("n_rows"))
        .withColumn("total_before", F.sum("total").over(running_window) - col("total"))
        .sortWithinPartitions(*group, "arrival_us")
    )
    schema = ", ".join(
        [instants.schema.toDDL(), *(f"{name} bigint" for name in _ALLOCATION_COLUMNS)]
    )
    allocated = instants.mapInArrow(allocate_panes, schema)
    return allocated.select(
        "instant", "rows_before", "total_before", *_ALLOCATION_COLUMNS
    )
