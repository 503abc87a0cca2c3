"""Panes driven by processing-time timers, which fire even when the stream is idle.

Row order is irrelevant here, so each task pre-aggregates its rows into full panes. Only their sums
and the few remaining rows reach the keyed state, even for a hot key. That state is a map from
window to a few numbers in Spark's state store, and is revisited when Spark's timers expire.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, field
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, posexplode, timestamp_millis, unix_millis
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from panewright.functions.clock import add_seconds
from panewright.operators.panes import row_contribution
from panewright.operators.windows import Sliding, assign_windows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The `fire_reason` of rows whose window state has been evicted.
EVICTED = "forgotten"

_STATE_SCHEMA = "n_panes long, reported long, waiting array<long>, deadline_ms long"
_FIRED_PANES_SCHEMA = (
    "end_ms long, first_index long, rows_before long, n_rows long, totals array<long>, "
    "fire_reason string, fire_ms long"
)

# Timer interval for keys with nothing to fire, so that their expired windows are still evicted.
_CLEANUP_INTERVAL_MS = 300_000


class FiredPanes(NamedTuple):
    """Consecutive panes of one window, each with `n_rows` rows."""

    end_ms: int
    first_index: int
    rows_before: int
    n_rows: int
    totals: list[int]
    fire_reason: str
    fire_ms: int


@dataclass
class WindowState:
    """State for one key and window. `waiting` buffers the amounts of the open pane."""

    n_panes: int = 0
    reported: int = 0
    waiting: list[int] = field(default_factory=list)
    deadline_ms: int = 0

    def fire(
        self, end_ms: int, pane_size: int, totals: list[int], reason: str, now_ms: int
    ) -> FiredPanes:
        fired = FiredPanes(
            end_ms, self.n_panes, self.reported, pane_size, totals, reason, now_ms
        )
        self.n_panes, self.reported = self.n_panes + len(
            totals
        ), self.reported + pane_size * len(totals)
        return fired


@dataclass(frozen=True)
class WallClockTrigger:
    """Fire after `count` rows, `delay` seconds after a pane's first row is read, or at window end.

    To allow for ingestion lag, a pane waits `grace` seconds past the window end, or past its first
    row if that is read later. `memory` is the state retention: a window is kept until the arrival
    watermark is that many seconds past its end, regardless of processing time. If None, state is
    evicted whenever no rows are buffered, which is sufficient when panes are only summed.
    """

    count: int
    delay: int
    grace: int = 1
    memory: int | None = 600

    def add(
        self,
        state: WindowState,
        end_ms: int,
        chunk_sums: list[int],
        remainder: list[int],
        now_ms: int,
    ) -> Iterator[FiredPanes]:
        """Add pre-aggregated `chunk_sums` and the `remainder` amounts, and fire any full panes."""
        opens_pane = (
            not state.waiting or len(state.waiting) + len(remainder) >= self.count
        )
        completed_sums, state.waiting = _sum_full_chunks(
            [*state.waiting, *remainder], self.count
        )
        if completed_sums or chunk_sums:
            yield state.fire(
                end_ms, self.count, completed_sums + chunk_sums, "count", now_ms
            )
        if opens_pane:
            close_ms = max(now_ms, end_ms) + self.grace * 1000
            state.deadline_ms = min(now_ms + self.delay * 1000, close_ms)

    def wake(
        self, state: WindowState, end_ms: int, now_ms: int
    ) -> Iterator[FiredPanes]:
        """Fire the open pane if its deadline has been reached."""
        if state.waiting and state.deadline_ms <= now_ms:
            reason = "delay" if state.deadline_ms < end_ms else "close"
            yield state.fire(
                end_ms, len(state.waiting), [sum(state.waiting)], reason, now_ms
            )
            state.waiting = []

    def has_expired(self, end_ms: int, watermark_ms: int) -> bool:
        return self.memory is not None and end_ms + self.memory * 1000 <= watermark_ms


class _KeyedPaneProcessor(StatefulProcessor):
    """Applies a trigger to the windows of one key."""

    def __init__(self, trigger: WallClockTrigger, key_columns: list[str]):
        self._trigger = trigger
        self._columns = key_columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._windows = handle, handle.getMapState(
            "windows", "end_ms long", _STATE_SCHEMA
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        trigger = self._trigger
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        chunk_sums = defaultdict(list)
        remainders = defaultdict(list)
        deadlines_ms = []
        for row in rows:
            chunk_sums[row.end_ms] += row.lots
            remainders[row.end_ms] += row.rest
        has_state = self._windows.exists()
        for end_ms in chunk_sums:
            stored = self._windows.getValue((end_ms,)) if has_state else None
            state = WindowState(*stored or ())
            if not stored and trigger.has_expired(
                end_ms, timerValues.getCurrentWatermarkInMs()
            ):
                n_rows = trigger.count * len(chunk_sums[end_ms]) + len(
                    remainders[end_ms]
                )
                total = sum(chunk_sums[end_ms] + remainders[end_ms])
                yield self._row(
                    key, state.fire(end_ms, n_rows, [total], EVICTED, now_ms)
                )
                continue
            for fired in trigger.add(
                state, end_ms, chunk_sums[end_ms], remainders[end_ms], now_ms
            ):
                yield self._row(key, fired)
            self._windows.updateValue((end_ms,), astuple(state))
            deadlines_ms += [state.deadline_ms] if state.waiting else []
        if deadlines_ms or not has_state:
            self._handle.registerTimer(
                min(deadlines_ms, default=_next_cleanup_ms(now_ms))
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        trigger = self._trigger
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        deadlines_ms = []
        for (end_ms,), stored in list(self._windows.iterator()):
            state = WindowState(*stored)
            fired = [
                self._row(key, pane) for pane in trigger.wake(state, end_ms, now_ms)
            ]
            yield from fired
            within_retention = trigger.memory is not None and not trigger.has_expired(
                end_ms, watermark_ms
            )
            if not (state.waiting or within_retention):
                self._windows.removeKey((end_ms,))
                continue
            if fired:
                self._windows.updateValue((end_ms,), astuple(state))
            deadlines_ms.append(
                state.deadline_ms if state.waiting else _next_cleanup_ms(now_ms)
            )
        if deadlines_ms:
            self._handle.registerTimer(min(deadlines_ms))

    def _row(self, key: tuple, fired: FiredPanes) -> Row:
        return Row(**dict(zip(self._columns, key)), **fired._asdict())


def wall_clock_panes(
    df: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    trigger: WallClockTrigger,
    value_col: str | None = None,
) -> DataFrame:
    """Aggregate a stream watermarked on `arrival_ts` into panes like those of `pane_aggregate`.

    Each pane has its own `n_rows` and `total` of `value_col`, plus the cumulative `running_rows`.
    `fire_ts` is the processing time of the micro-batch that emitted it.
    """
    group_cols = [*keys, "end_ms"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups = pa.table(batch).group_by(group_cols, use_threads=False)
            aggregated = groups.aggregate([("amount", "list")])
            partials = (
                _sum_full_chunks(amounts, trigger.count)
                for amounts in aggregated["amount_list"].to_pylist()
            )
            result = aggregated.select(group_cols)
            for name, values in zip(("lots", "rest"), zip(*partials)):
                result = result.append_column(
                    name, pa.array(values, pa.list_(pa.int64()))
                )
            yield from result.to_batches()

    key_schema = ", ".join(
        f"{key} {df.schema[key].dataType.simpleString()}" for key in keys
    )
    amounts_df = assign_windows(df, window).select(
        *keys,
        unix_millis("window_end").alias("end_ms"),
        row_contribution(df, value_col).alias("amount"),
    )
    fired_df = (
        amounts_df.mapInArrow(
            pre_aggregate,
            f"{key_schema}, end_ms long, lots array<long>, rest array<long>",
        )
        .groupBy(*keys)
        .transformWithState(
            _KeyedPaneProcessor(trigger, list(keys)),
            f"{key_schema}, {_FIRED_PANES_SCHEMA}",
            "append",
            "ProcessingTime",
        )
    )
    window_end = timestamp_millis("end_ms")
    return fired_df.select("*", posexplode("totals").alias("n", "total")).select(
        *keys,
        add_seconds(window_end, -window.size).alias("window_start"),
        window_end.alias("window_end"),
        (col("first_index") + col("n")).alias("pane_index"),
        "fire_reason",
        timestamp_millis("fire_ms").alias("fire_ts"),
        "n_rows",
        "total",
        (col("rows_before") + (col("n") + 1) * col("n_rows")).alias("running_rows"),
    )


def _sum_full_chunks(
    amounts: list[int], chunk_size: int
) -> tuple[list[int], list[int]]:
    """Return the sum of each full chunk of `amounts`, and the remaining amounts."""
    split_index = len(amounts) - len(amounts) % chunk_size
    return [*map(sum, batched(amounts[:split_index], chunk_size))], amounts[
        split_index:
    ]


def _next_cleanup_ms(now_ms: int) -> int:
    """Return the next cleanup time, interval-aligned so a key's repeat requests share one timer."""
    return (now_ms // _CLEANUP_INTERVAL_MS + 1) * _CLEANUP_INTERVAL_MS
