"""Timer-based pane splitting, the one step that Spark's built-in functions cannot express.

A pane's deadline depends on where the previous pane ended, so timed panes need a sequential scan.
Spark partitions and sorts the rows; the scan processes one Arrow batch at a time and carries over
a single summary row between batches, so memory use does not depend on the window's size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_COLUMNS = (
    "pane_index",
    "first_us",
    "last_us",
    "n_rows",
    "total",
    "running_rows",
    "running_total",
)


@dataclass(frozen=True)
class TimedPaneSplitter:
    """Aggregates sorted rows into one summary per pane, for use with `mapInArrow`.

    Input rows have the `group` columns (including `end_us`), `arrival_us` and `amount`.
    Summaries have the `group` columns and `SUMMARY_COLUMNS`.
    """

    group: tuple[str, ...]
    delay_us: int
    count: int | None
    require_both: bool
    late_count: int | None

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_pane = None
        for batch in filter(len, batches):
            panes = self._cut(batch, last_pane)
            yield panes[:-1]
            last_pane = panes[-1:]
        if last_pane is not None:
            yield last_pane

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `_row` struct with its pane index, `_pane`, passing other columns through."""
        last_pane = None
        for batch in filter(len, batches):
            panes = self._cut(
                pa.RecordBatch.from_struct_array(batch["_row"]), last_pane
            )
            pane_sizes = panes["n_rows"].to_numpy().copy()
            if last_pane is not None:
                pane_sizes[0] -= last_pane["n_rows"][0].as_py()
            pane_indexes = np.repeat(panes["pane_index"].to_numpy(), pane_sizes)
            yield batch.drop_columns("_row").append_column(
                "_pane", pa.array(pane_indexes)
            )
            last_pane = panes[-1:]

    def _cut(
        self, batch: pa.RecordBatch, last_pane: pa.RecordBatch | None
    ) -> pa.RecordBatch:
        """Summarise a batch, prepending the previous batch's last pane as it may still be open."""
        group_keys = batch.select(self.group)
        arrival_us = batch["arrival_us"].to_numpy()
        amount = batch["amount"].to_numpy()
        rows = {
            "first_us": arrival_us,
            "last_us": arrival_us,
            "n_rows": np.ones_like(arrival_us),
            "total": amount,
        }
        carryover = dict.fromkeys(SUMMARY_COLUMNS, 0)
        if last_pane is not None:
            carryover = last_pane.select(SUMMARY_COLUMNS).to_pylist()[0]
            group_keys = pa.concat_batches([last_pane.select(self.group), group_keys])
            rows = {
                name: np.insert(values, 0, carryover[name])
                for name, values in rows.items()
            }

        is_group_start = _differs_from_previous(group_keys)
        starts = self._pane_starts(
            rows, group_keys["end_us"].to_numpy(), is_group_start
        )
        stops = np.append(starts[1:], len(group_keys))
        ordinal = np.arange(len(starts))
        group_first_pane = np.maximum.accumulate(ordinal * is_group_start[starts])
        panes = {
            "pane_index": ordinal
            - group_first_pane
            + (group_first_pane == 0) * carryover["pane_index"],
            "first_us": rows["first_us"][starts],
            "last_us": rows["last_us"][stops - 1],
        }
        for pane_col, running_col in (
            ("n_rows", "running_rows"),
            ("total", "running_total"),
        ):
            panes[pane_col] = _range_sums(rows[pane_col], starts, stops)
            if last_pane is not None:
                rows[pane_col][0] = carryover[running_col]
            panes[running_col] = _range_sums(
                rows[pane_col], starts[group_first_pane], stops
            )
        summaries = group_keys.take(starts)
        for name in SUMMARY_COLUMNS:
            summaries = summaries.append_column(name, pa.array(panes[name]))
        return summaries

    def _pane_starts(
        self, rows: dict, end_us: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Return the index of each pane's first row.

        Computes where a pane starting at each row would stop, then follows those indexes from row 0.
        """
        arrival_us, size = rows["first_us"], len(end_us)
        is_late = arrival_us >= end_us
        # A pane never spans two groups or mixes on-time and late rows.
        is_run_start = is_group_start | np.diff(is_late, prepend=is_late[0])
        run_stop = np.append(np.flatnonzero(is_run_start), size)[
            np.cumsum(is_run_start)
        ]

        def get_count_stop(limit: int | None) -> np.ndarray:
            return (
                run_stop
                if limit is None
                else np.arange(size) + limit - rows["n_rows"] + 1
            )

        # Build one monotonic timeline for all runs. Capping gaps at the delay does not affect panes.
        gaps_us = np.clip(np.diff(arrival_us, prepend=arrival_us[0]), 0, self.delay_us)
        timeline_us = np.cumsum(gaps_us)
        delay_stop = np.searchsorted(timeline_us, timeline_us + self.delay_us)
        combine_stops = np.maximum if self.require_both else np.minimum
        on_time_stop = combine_stops(delay_stop, get_count_stop(self.count))
        stop = np.minimum(
            run_stop, np.where(is_late, get_count_stop(self.late_count), on_time_stop)
        )

        starts = []
        position = 0
        next_starts = stop.tolist()
        while position < size:
            starts.append(position)
            position = next_starts[position]
        return np.array(starts)


def _differs_from_previous(batch: pa.RecordBatch) -> np.ndarray:
    differs = np.zeros(len(batch), dtype=bool)
    differs[0] = True
    for column in batch.columns:
        current, previous = column[1:], column[:-1]
        null_mismatch = pc.xor(current.is_null(), previous.is_null())
        changed = pc.coalesce(pc.not_equal(current, previous), null_mismatch)
        differs[1:] |= changed.to_numpy(zero_copy_only=False)
    return differs


def _range_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Sum `values[start:stop]` for each range. Raises on 64-bit overflow, as Spark does."""
    may_overflow = np.abs(values, dtype=np.float64).sum() >= 2.0**62
    prefix_sums = np.insert(
        np.cumsum(values.astype(object) if may_overflow else values), 0, 0
    )
    return (prefix_sums[stops] - prefix_sums[starts]).astype(np.int64)
