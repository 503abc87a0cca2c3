"""Pane assignment for windows with no fixed end: session windows and the global window.

These windows can hold a large share of all rows, so they are never sorted as a whole. Time is
bucketed into slots, and rows are sorted only within their key and slot. A small per-slot summary
then gives each slot's row offset. Every pane has a capacity of `count` rows, and a pane that fires
on its timer leaves some of it *unfilled*, so a row's pane index is
(preceding rows + preceding unfilled capacity) // `count`.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    flatten,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from panewright.functions.clock import (
    ARRIVAL_COL,
    MICROS_PER_SECOND,
    SEQ_COL,
    add_seconds,
    floor_div,
    floor_time,
)
from panewright.operators.panes import row_contribution
from panewright.operators.sessions import label_sessions
from panewright.operators.triggers import firing_struct

SKEW_SLOT_US = 10_000


@dataclass(frozen=True)
class OpenEndedPanes:
    """Panes that fire every `count` rows per key. Exactly one of `gap` or `delay` is required.

    With `gap`, windows are sessions and a partial pane fires when its session closes. With `delay`,
    there is a single global window, and a pane fires at most `delay` seconds after it opens.

    The slot width equals the gap or delay. Set `crowded` to use much narrower slots for skewed
    data; this does not affect the result.
    """

    keys: Sequence[str]
    count: int
    gap: int | None = None
    delay: int | None = None
    value: str | None = None
    crowded: bool = False

    def __post_init__(self):
        if (self.gap is None) == (self.delay is None):
            raise ValueError("give either a session gap or a delay")
        if self.count < 1 or (self.gap or self.delay or 0) < 1:
            raise ValueError("count, gap and delay must be positive")

    def aggregate(self, df: DataFrame) -> DataFrame:
        """Return one row per pane, with the columns described in `summarise`."""
        return self.summarise(self.number(df))

    def slot(self) -> Column:
        """Return a struct of the row's key columns and time slot number."""
        width_us = (
            SKEW_SLOT_US
            if self.crowded
            else (self.gap or self.delay) * MICROS_PER_SECOND
        )
        return struct(
            *self.keys, floor_div(unix_micros(ARRIVAL_COL), width_us).alias("_number")
        )

    def number(
        self, df: DataFrame, previous_panes: DataFrame | None = None
    ) -> DataFrame:
        """Add `window_start`, `pane_index`, `running_rows` and `running_total` to every row.

        `previous_panes` holds the last pane fired for each key before these rows, if any.
        """
        df = df.withColumns(
            {"_slot": self.slot(), "amount": row_contribution(df, self.value)}
        )
        slots = (
            self._timed_slots(df) if self.delay else self._slots(df, unfilled=lit(0))
        )
        if previous_panes is not None:
            slots = slots.unionByName(
                self._as_slots(previous_panes), allowMissingColumns=True
            )
        running_window = (
            Window.partitionBy("_slot")
            .orderBy(ARRIVAL_COL, SEQ_COL)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rank = F.count("*").over(running_window)
        return df.join(self._offsets(slots), "_slot").select(
            *df.drop("_slot").columns,
            "window_start",
            floor_div(col("places_before") + rank - 1, self.count).alias("pane_index"),
            (col("rows_before") + rank).alias("running_rows"),
            (col("total_before") + F.sum("amount").over(running_window)).alias(
                "running_total"
            ),
        )

    def summarise(self, numbered_df: DataFrame) -> DataFrame:
        """Aggregate the output of `number` into panes, with a schema like that of `pane_aggregate`.

        `window_start` is the window's first arrival time. `window_end` is replaced by `last_ts`
        and `last_seq`, taken from the pane's last row.
        """
        if self.gap:
            timeout_firing = firing_struct("close", add_seconds("last_ts", self.gap))
        else:
            timeout_firing = firing_struct("delay", add_seconds("first_ts", self.delay))
        count_firing = when(
            col("n_rows") == self.count, firing_struct("count", col("last_ts"))
        )
        panes = numbered_df.groupBy(*self.keys, "window_start", "pane_index").agg(
            F.min(ARRIVAL_COL).alias("first_ts"),
            F.max(ARRIVAL_COL).alias("last_ts"),
            max_by(SEQ_COL, "running_rows").alias("last_seq"),
            F.count("*").alias("n_rows"),
            F.sum("amount").alias("total"),
            F.max("running_rows").alias("running_rows"),
            max_by("running_total", "running_rows").alias("running_total"),
        )
        panes = panes.withColumn("_firing", count_firing.otherwise(timeout_firing))
        return panes.select("*", "_firing.*").drop("_firing", "first_ts")

    def _slots(self, df: DataFrame, **extra_aggs: Column) -> DataFrame:
        """Aggregate to one summary row per key and slot."""
        return df.groupBy("_slot").agg(
            *(col("_slot")[key].alias(key) for key in self.keys),
            F.min(ARRIVAL_COL).alias("first_ts"),
            F.max(ARRIVAL_COL).alias("last_ts"),
            F.count("*").alias("n_rows"),
            F.sum("amount").alias("total"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )

    def _timed_slots(self, df: DataFrame) -> DataFrame:
        """Return slot summaries with `unfilled`, the unused capacity of an earlier timed-out pane.

        A slot is no wider than the delay, so only a pane that crosses a slot boundary can time out,
        and the slot's first and last `count` arrivals determine whether it does. This depends on
        the previous pane, so each key's summaries are scanned sequentially. The scan reads one
        summary per delay interval, however hot the key is.
        """
        keys = self.keys
        count = self.count
        delay_us = self.delay * MICROS_PER_SECOND

        def compute_unfilled(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key, remaining, deadline = None, 0, 0
            for batch in batches:
                unfilled = []
                columns = (
                    batch[name].to_pylist() for name in ("n_rows", "edges", *keys)
                )
                for n_rows, boundary_times, *key in zip(*columns):
                    if key != current_key:
                        current_key, remaining = key, 0
                    n_on_time = min(bisect_left(boundary_times, deadline), remaining)
                    remaining -= n_on_time
                    unfilled.append(remaining if n_on_time < n_rows else 0)
                    if n_on_time < n_rows:
                        n_pending = (n_rows - n_on_time) % count
                        remaining = -n_pending % count
                        deadline = boundary_times[-n_pending] + delay_us
                batch = batch.append_column("unfilled", pa.array(unfilled, pa.int64()))
                yield batch.drop_columns("edges")

        slot_window = Window.partitionBy("_slot").orderBy(ARRIVAL_COL)
        lag_ts = lag(ARRIVAL_COL, count).over(slot_window)
        lead_ts = lead(ARRIVAL_COL, count).over(slot_window)
        boundary_time = when(isnull(lag_ts) | isnull(lead_ts), unix_micros(ARRIVAL_COL))
        boundary_times = sort_array(collect_list("_edge"))
        slots = self._slots(df.withColumn("_edge", boundary_time), edges=boundary_times)
        wide_slots = self._widened(slots) if self.crowded else slots
        sorted_slots = wide_slots.repartition(*keys).sortWithinPartitions(
            *keys, "first_ts"
        )
        with_unfilled = sorted_slots.mapInArrow(
            compute_unfilled,
            f"{wide_slots.drop('edges').schema.toDDL()}, unfilled bigint",
        )
        if not self.crowded:
            return with_unfilled
        unfilled_counts = with_unfilled.select(*keys, "first_ts", "unfilled")
        return slots.drop("edges").unionByName(
            unfilled_counts, allowMissingColumns=True
        )

    def _widened(self, slots: DataFrame) -> DataFrame:
        """Merge narrow slots and their boundary times (`edges`) into slots as wide as the delay."""
        group_cols = [*self.keys, floor_time("first_ts", self.delay)]

        def is_near_boundary(order: Column) -> Column:
            running_count = F.sum("n_rows").over(
                Window.partitionBy(*group_cols).orderBy(order)
            )
            return running_count - col("n_rows") < self.count

        is_boundary_slot = is_near_boundary(asc("first_ts")) | is_near_boundary(
            desc("first_ts")
        )
        grouped = slots.withColumn(
            "edges", when(is_boundary_slot, col("edges"))
        ).groupBy(*group_cols)
        return grouped.agg(
            F.min("first_ts").alias("first_ts"),
            F.sum("n_rows").alias("n_rows"),
            sort_array(flatten(collect_list("edges"))).alias("edges"),
        ).select(*self.keys, "first_ts", "n_rows", "edges")

    def _as_slots(self, panes: DataFrame) -> DataFrame:
        """Convert each pane to a placeholder slot that carries its window's running state."""
        return panes.select(
            *self.keys,
            col("window_start").alias("first_ts"),
            "last_ts",
            col("running_rows").alias("n_rows"),
            col("running_total").alias("total"),
            ((col("pane_index") + 1) * self.count - col("running_rows")).alias(
                "unfilled"
            ),
        )

    def _offsets(self, slots: DataFrame) -> DataFrame:
        """Return each slot's window start and the window's running totals before that slot."""
        partition_cols = self.keys
        if self.gap:
            slots = label_sessions(slots, partition_cols, self.gap)
            partition_cols = [*partition_cols, "session_start"]
        running_window = Window.partitionBy(*partition_cols).orderBy(
            "first_ts", isnotnull("_slot")
        )
        rows_before = F.sum("n_rows").over(running_window) - col("n_rows")
        return slots.select(
            "_slot",
            F.min("first_ts").over(running_window).alias("window_start"),
            rows_before.alias("rows_before"),
            (rows_before + F.sum("unfilled").over(running_window)).alias(
                "places_before"
            ),
            (F.sum("total").over(running_window) - col("total")).alias("total_before"),
        )
