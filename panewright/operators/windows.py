"""Keyed aggregations over tumbling, sliding and session windows, for batch and streaming.

Durations are whole seconds. Window ends are exclusive, fixed windows are epoch-aligned, and empty
windows produce no rows. On a stream with a watermark on `arrival_ts`, each window is emitted
once, when its result is final.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    make_interval,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
    window_time,
)

from panewright.functions.clock import (
    ARRIVAL_COL,
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
)
from panewright.operators import combiners
from panewright.operators.combiners import Measures
from panewright.operators.sessions import (
    merge_fragments,
    build_session_fragments,
    finalize_sessions,
)
from panewright.operators.transforms import fan_out


class ClosingTimes(NamedTuple):
    """Arrival times at which the `first` and `last` results that include a row are due."""

    first: Column
    last: Column

    @classmethod
    def of_all(cls, *closing_times: Self) -> Self:
        """Combine the closing times of a job that uses multiple window types."""
        first_times, last_times = zip(*closing_times)
        return cls(least(*first_times), greatest(*last_times))


@dataclass(frozen=True)
class Sliding:
    """Windows of `size` seconds that start every `period` seconds."""

    size: int
    period: int

    def __post_init__(self):
        if not 0 < self.period <= self.size:
            raise ValueError("a window needs 0 < period <= size")

    def bounds(self, time_col: str) -> Column:
        return F.window(time_col, f"{self.size} seconds", f"{self.period} seconds")

    def last_end(self, time_col: str) -> Column:
        """Return the end of the last window that contains the row."""
        return add_seconds(floor_time(time_col, self.period), self.size)

    def closing(self, time_col: str = ARRIVAL_COL, lateness: int = 0) -> ClosingTimes:
        last_ended_start = floor_time(add_seconds(time_col, -self.size), self.period)
        first_close = add_seconds(last_ended_start, self.period + self.size + lateness)
        return ClosingTimes(first_close, add_seconds(self.last_end(time_col), lateness))


class Tumbling(Sliding):
    """Contiguous, non-overlapping windows of `size` seconds."""

    def __init__(self, size: int):
        super().__init__(size, size)


@dataclass(frozen=True)
class Session:
    """Sessions of rows less than `gap` seconds apart, from the first row to `gap` after the last."""

    gap: int

    def __post_init__(self):
        if self.gap <= 0:
            raise ValueError("a session needs a positive gap")

    def bounds(self, time_col: str) -> Column:
        # Spark also merges rows that are exactly one gap apart, so subtract one microsecond.
        return session_window(
            time_col, f"{self.gap * MICROS_PER_SECOND - 1} microseconds"
        )

    def last_end(self, time_col: str) -> Column:
        """Return the end of a session that contains only this row."""
        return add_seconds(time_col, self.gap)

    def closing(self, time_col: str = ARRIVAL_COL, lateness: int = 0) -> ClosingTimes:
        max_delay = 0 if time_col == ARRIVAL_COL else self.gap + lateness
        end = add_seconds(time_col, self.gap + max_delay)
        return ClosingTimes(_minus_one_microsecond(end), end)


def window_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    window: Sliding | Session,
    measures: Measures,
    time_col: str = ARRIVAL_COL,
    lateness: int | None = None,
) -> DataFrame:
    """Aggregate by key and window, returning `keys`, `window_start`, `window_end` and `measures`.

    With `lateness`, windows are assigned by `time_col` but expire by arrival time: a row is
    included only if it arrives less than `lateness` seconds after its window ends. This depends
    only on the row's two timestamps, so batch and streaming results match for any input order.
    """
    if isinstance(window, Session) and lateness is not None:
        rows = rows.where(~is_too_late(window, time_col, lateness))
    if isinstance(window, Session) and not rows.isStreaming:
        fragments = build_session_fragments(rows, keys, window.gap, measures, time_col)
        sessions = merge_fragments(fragments, keys, window.gap, measures)
        return finalize_sessions(sessions, keys, window.gap, measures)

    build_grouping = (
        _build_session_grouping
        if isinstance(window, Session)
        else _build_fixed_grouping
    )
    rows, group_col, start, end = build_grouping(rows, window, time_col, lateness)
    bounds = [start.alias("window_start"), end.alias("window_end")]
    aggregated = rows.groupBy(*keys, group_col).agg(
        *combiners.partial_aggregates(measures)
    )
    return aggregated.select(*keys, *bounds, *combiners.finished(measures))


def multi_window_aggregate(
    rows: DataFrame,
    branches: Mapping[str, tuple[str, Tumbling | Session]],
    measures: Measures,
    time_col: str = ARRIVAL_COL,
) -> DataFrame:
    """Compute a `window_aggregate` for every branch in a single pass and a single shuffle.

    `branches` maps each label to a key column and a window. The result has `label`, `result_key`,
    the window bounds and `measures`. A tumbling window is modeled as a session by flooring
    timestamps to the window start and using the window size as the gap.
    """
    label, gap = col("label"), lit(None)
    for name, (_, window) in branches.items():
        gap_seconds = window.gap if isinstance(window, Session) else window.size
        gap = when(label == name, gap_seconds).otherwise(gap)

    def build_branch(
        name: str, key: str, window: Tumbling | Session
    ) -> dict[str, Column]:
        time = (
            col(time_col)
            if isinstance(window, Session)
            else floor_time(time_col, window.size)
        )
        return {
            "label": lit(name),
            "result_key": col(key),
            "_time": add_seconds(time, 0),
        }

    keys = ["label", "result_key"]
    rows = fan_out(
        rows,
        rows.columns,
        *(build_branch(name, *spec) for name, spec in branches.items()),
    )
    if not rows.isStreaming:
        fragments = build_session_fragments(rows, keys, gap, measures, "_time")
        return finalize_sessions(
            merge_fragments(fragments, keys, gap, measures), keys, gap, measures
        )

    exclusive_gap = make_interval(
        secs=(gap.cast("long") * MICROS_PER_SECOND - 1).cast("decimal(18)")
        / MICROS_PER_SECOND
    )
    sessions = transfer_watermark(rows, "_held", col("_time")).groupBy(
        *keys, session_window("_held", exclusive_gap)
    )
    return sessions.agg(*combiners.partial_aggregates(measures)).select(
        *keys,
        col("session_window.start").alias("window_start"),
        timestamp_micros(unix_micros("session_window.end") + 1).alias("window_end"),
        *combiners.finished(measures),
    )


def chainable_window_aggregate(
    rows: DataFrame, keys: Sequence[str], window: Sliding, measures: Measures
) -> DataFrame:
    """Compute partial aggregates per key and window that can be re-windowed in the same stream.

    Each result's `arrival_ts` is set to the last microsecond of its window.
    """
    return (
        rows.groupBy(*keys, window.bounds(ARRIVAL_COL))
        .agg(*combiners.partial_aggregates(measures))
        .select(*keys, window_time("window").alias(ARRIVAL_COL), *measures)
    )


def assign_windows(
    rows: DataFrame,
    window: Sliding,
    time_col: str = ARRIVAL_COL,
    lateness: int | None = None,
) -> DataFrame:
    """Explode each row into its windows. With `lateness`, skip those already expired on arrival."""
    assigned = rows.withColumn("_window", window.bounds(time_col)).select(
        *rows.columns,
        col("_window.start").alias("window_start"),
        col("_window.end").alias("window_end"),
    )
    if lateness is None:
        return assigned
    return assigned.where(col(ARRIVAL_COL) < add_seconds("window_end", lateness))


def is_too_late(window: Sliding | Session, time_col: str, lateness: int) -> Column:
    """Return whether a row arrives after all of its windows have expired."""
    return col(ARRIVAL_COL) >= add_seconds(window.last_end(time_col), lateness)


def transfer_watermark(rows: DataFrame, col_name: str, timestamp: Column) -> DataFrame:
    """Move the watermark from `arrival_ts` to a new column `col_name`.

    A streaming aggregation grouped by `col_name` emits each group once the arrival-time watermark
    passes `timestamp`.
    """
    # Spark identifies the event-time column by its metadata and allows only one such column.
    # Recomputing `arrival_ts` strips that metadata from it.
    return rows.select(
        *(column for column in rows.columns if column != ARRIVAL_COL),
        add_seconds(ARRIVAL_COL, 0).alias(ARRIVAL_COL),
        timestamp.alias(col_name, metadata=rows.schema[ARRIVAL_COL].metadata),
    )


def _minus_one_microsecond(timestamp: Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) - 1)


class _WindowGrouping(NamedTuple):
    """Input rows, their window grouping column, and expressions for the window bounds."""

    rows: DataFrame
    group: Column
    start: Column
    end: Column


def _build_fixed_grouping(
    rows: DataFrame, window: Sliding, time_col: str, lateness: int | None
) -> _WindowGrouping:
    if lateness is None:
        return _WindowGrouping(
            rows, window.bounds(time_col), col("window.start"), col("window.end")
        )
    rows = assign_windows(rows, window, time_col, lateness)
    rows = transfer_watermark(rows, "_expiry", add_seconds("window_end", lateness))
    end = add_seconds("_expiry", -lateness)
    return _WindowGrouping(rows, col("_expiry"), add_seconds(end, -window.size), end)


def _build_session_grouping(
    rows: DataFrame, window: Session, time_col: str, lateness: int | None
) -> _WindowGrouping:
    # A row can arrive up to `max_delay` after its event time. Shift timestamps forward by that much
    # to keep each session open until no accepted row can extend it, then shift the bounds back.
    max_delay = 0 if lateness is None else window.gap + lateness
    if max_delay:
        rows = transfer_watermark(rows, "_held", add_seconds(time_col, max_delay))
        time_col = "_held"
    start = add_seconds("session_window.start", -max_delay)
    end = timestamp_micros(
        unix_micros("session_window.end") + 1 - max_delay * MICROS_PER_SECOND
    )
    return _WindowGrouping(rows, window.bounds(time_col), start, end)
