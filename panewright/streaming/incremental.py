"""Order-dependent operators that run incrementally, one micro-batch at a time.

Each takes the new rows and the `BatchState`, returns the results that are ready to emit, and
retains only the state that later results need. A row behind the watermark is processed normally
unless it would change an emitted result or its window's state has expired.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL, add_seconds
from panewright.operators import skew
from panewright.operators.combiners import Measures
from panewright.operators.joins import null_safe_join
from panewright.operators.open_ended_panes import OpenEndedPanes
from panewright.operators.panes import FixedPanes
from panewright.operators.running import top_k_per_group
from panewright.operators.sessions import (
    merge_fragments,
    build_session_fragments,
    finalize_sessions,
)
from panewright.operators.triggers import Trigger
from panewright.operators.windows import Session, Sliding, is_too_late
from panewright.streaming.carry import MIN_TIMESTAMP, BatchState


def emit_panes(
    df: DataFrame,
    state: BatchState,
    keys: Sequence[str],
    window: Sliding,
    trigger: Trigger,
    value: str | Measures | None = None,
    time_col: str = ARRIVAL_COL,
    lateness: int = 0,
) -> DataFrame:
    """Apply `pane_aggregate` incrementally, storing each open window's last pane and pending rows."""
    operator = FixedPanes(keys, window, trigger, value, time_col, lateness).for_rows(df)
    pending = state.table("unreported")
    last_panes = state.table("last_panes")
    group_cols = operator.group
    expiry = add_seconds("window_end", lateness)
    df = _filter_unreported_rows(
        operator.assign(df), state, last_panes.earlier, group_cols, expiry
    )
    if trigger.once and last_panes.earlier is not None:
        df = null_safe_join(df, last_panes.earlier, group_cols, "left_anti")
    df = pending.resume(df)
    ready_df = df.where(state.has_passed(ARRIVAL_COL))
    n_pending = 0 if pending.earlier is None else skew.estimated_rows(pending.earlier)
    is_skewed = _has_hot_group(ready_df, state, group_cols)
    operator = replace(operator, crowded=is_skewed, n_rows=state.n_rows + n_pending)
    due_df = operator.cut(ready_df).where(state.has_passed("fire_ts"))
    fired_df = state.reused(operator.continued(due_df, last_panes.earlier))
    if state.closes_all:
        return operator.finished(fired_df)

    is_open = ~state.has_passed(expiry)
    latest_df = _get_latest_panes(fired_df.where(is_open), group_cols).select(
        *group_cols, struct("*").alias("pane")
    )
    joined_df = state.reused(
        null_safe_join(
            operator.number(df.where(is_open)), latest_df, group_cols, "left"
        )
    )
    row_offset = col("row_number") - col("pane.last_row_number")
    is_pending = (
        row_offset.isNull() if trigger.once else row_offset.isNull() | (row_offset > 0)
    )
    pending.keep(joined_df.where(is_pending).select(df.columns))
    updated_df = joined_df.where(row_offset == 0).select(
        "pane.*", col(SEQ_COL).alias("last_seq")
    )
    last_panes.keep(
        _get_latest_panes(last_panes.resume(updated_df).where(is_open), group_cols)
    )
    return operator.finished(fired_df)


def emit_open_ended_panes(
    df: DataFrame, state: BatchState, operator: OpenEndedPanes
) -> DataFrame:
    """Apply `OpenEndedPanes` incrementally, storing each key's last pane and pending rows."""
    pending = state.table("unreported")
    last_panes = state.table("last_panes", lasting=not operator.gap)
    # A session fires at least once every `count` gaps. The global window never expires.
    ttl = operator.gap and operator.count * operator.gap
    expiry = ttl and add_seconds(ARRIVAL_COL, ttl)
    df = pending.resume(
        _filter_unreported_rows(df, state, last_panes.earlier, operator.keys, expiry)
    )
    ready_df = df.where(state.has_passed(ARRIVAL_COL))
    operator = replace(
        operator, crowded=_has_hot_group(ready_df, state, [operator.slot()])
    )
    numbered_df = state.reused(operator.number(ready_df, last_panes.earlier))
    panes_df = state.reused(operator.summarise(numbered_df))
    fired_df = panes_df.where(state.has_passed("fire_ts"))

    pane_keys = [*operator.keys, "window_start", "pane_index"]
    unfired_df = panes_df.where(~state.has_passed("fire_ts")).select(pane_keys)
    pending_df = null_safe_join(numbered_df, unfired_df, pane_keys, "left_semi").select(
        df.columns
    )
    pending.keep(pending_df.unionByName(df.where(~state.has_passed(ARRIVAL_COL))))

    latest_df = _get_latest_panes(last_panes.resume(fired_df), operator.keys)
    if ttl:
        latest_df = latest_df.where(~state.has_passed(add_seconds("last_ts", 2 * ttl)))
    last_panes.keep(latest_df)
    return fired_df


class OpenSessions:
    """Session state for a step, stored as fragments with `first_ts` and `last_ts`.

    A session closes `gap + grace_period` seconds after its last row. It is retained for one more
    gap, because until then a row recent enough to open a new session could still fall into it.
    """

    def __init__(
        self, state: BatchState, keys: Sequence[str], gap: int, grace_period: int = 0
    ):
        self._carry = state
        self._keys = keys
        self._gap = gap
        self._wait = gap + grace_period
        self._table = state.table("sessions")
        self._was_closed = state.had_passed(add_seconds("last_ts", self._wait))

    def admit(self, df: DataFrame, time_col: str = ARRIVAL_COL) -> DataFrame:
        """Filter out late rows, returning those that fall after their key's closed sessions."""
        timestamp = col(time_col)
        state_df = self._table.earlier
        if state_df is not None:
            closed_end = when(self._was_closed, add_seconds("last_ts", self._gap))
            state_df = state_df.groupBy(*self._keys).agg(
                F.max(closed_end).alias("_closed_until"),
                F.min("first_ts").alias("_open_since"),
            )
        open_session_override = when(timestamp >= col("_open_since"), False)
        has_conflict = coalesce(timestamp < col("_closed_until"), open_session_override)
        is_expired = self._carry.had_passed(add_seconds(timestamp, self._wait))
        return self._carry.admit(df, is_expired, state_df, self._keys, has_conflict)

    def resume(self, fragments_df: DataFrame) -> DataFrame:
        """Union the new fragments with those of the open sessions."""
        previous_df = self._table.earlier
        if previous_df is None:
            return fragments_df
        return fragments_df.unionByName(previous_df.where(~self._was_closed))

    def close(self, sessions_df: DataFrame) -> DataFrame:
        """Update the state with the merged sessions and return those that close in this batch."""
        state = self._carry
        previous_df = self._table.earlier
        state_df = sessions_df = state.reused(sessions_df)
        if previous_df is not None:
            state_df = sessions_df.unionByName(previous_df.where(self._was_closed))
        is_expired = state.has_passed(add_seconds("last_ts", self._wait + self._gap))
        self._table.keep(state_df.where(~is_expired))
        return sessions_df.where(state.has_passed(add_seconds("last_ts", self._wait)))


def emit_closed_sessions(
    df: DataFrame,
    state: BatchState,
    keys: Sequence[str],
    window: Session,
    measures: Measures,
    time_col: str = ARRIVAL_COL,
    lateness: int = 0,
) -> DataFrame:
    """Sessionize rows in a step that also has other state, storing one row per open session."""
    grace_period = 0
    if time_col != ARRIVAL_COL:
        df = df.where(~is_too_late(window, time_col, lateness))
        grace_period = window.gap + lateness
    sessions = OpenSessions(state, keys, window.gap, grace_period)
    fragments_df = build_session_fragments(
        sessions.admit(df, time_col), keys, window.gap, measures, time_col
    )
    closed_df = sessions.close(
        merge_fragments(sessions.resume(fragments_df), keys, window.gap, measures)
    )
    return finalize_sessions(closed_df, keys, window.gap, measures)


def deduplicate_deliveries(df: DataFrame, state: BatchState, memory: int) -> DataFrame:
    """Drop redelivered rows. Each `seq` is retained for `memory` seconds behind the watermark."""
    seen = state.table("seen")
    expiry = add_seconds(ARRIVAL_COL, memory)
    df = state.admit(df, state.had_passed(expiry)).distinct()
    if seen.earlier is not None:
        df = df.join(seen.earlier, SEQ_COL, "left_anti")
    df = state.reused(df)
    seen.keep(
        seen.resume(df.select(SEQ_COL, ARRIVAL_COL)).where(~state.has_passed(expiry))
    )
    return df


def arrival_order_key(arrival: Column, seq: Column | None = None) -> Column:
    """Build an arrival-order sort key. A missing `seq` sorts first within its arrival time."""
    min_seq = lit(MIN_TIMESTAMP)
    return struct(
        arrival.alias(ARRIVAL_COL), coalesce(lit(seq), min_seq).alias(SEQ_COL)
    )


def _filter_unreported_rows(
    df: DataFrame,
    state: BatchState,
    last_panes_df: DataFrame | None,
    group_cols: Sequence[str],
    expiry: Column | None,
) -> DataFrame:
    """Return the rows that arrive after their group's last emitted pane.

    The cutoff is the pane's last row for a count trigger, or its firing time for a timer.
    """
    if last_panes_df is not None:
        trigger_seq = when(col("fire_reason").endswith("count"), col("last_seq"))
        cutoff = arrival_order_key(col("fire_ts"), trigger_seq).alias("_reported_until")
        last_panes_df = last_panes_df.select(*group_cols, cutoff)
    has_conflict = arrival_order_key(col(ARRIVAL_COL), col(SEQ_COL)) < col(
        "_reported_until"
    )
    is_expired = lit(False) if expiry is None else state.had_passed(expiry)
    return state.admit(df, is_expired, last_panes_df, group_cols, has_conflict)


def _get_latest_panes(panes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    newest_first = [desc("window_start"), desc("pane_index")]
    return top_k_per_group(panes_df, group_cols, newest_first, 1).drop("place")


def _has_hot_group(
    df: DataFrame, state: BatchState, group_cols: Sequence[Column | str]
) -> bool:
    """Check for skew. Small micro-batches skip the check, since the job is already keeping up."""
    return state.n_rows > skew.MIN_CROWDED_ROWS and skew.has_crowded_group(
        df, group_cols
    )
