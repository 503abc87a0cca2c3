"""Batch sessionization that avoids shuffling all of a key's rows to one task.

Rows with the same key in the same gap-wide time bucket always share a session. They are
pre-aggregated into one *fragment* per bucket, with `first_ts`, `last_ts` and partial measures.
Only the fragments are then sorted per key, and even a hot key has at most one per gap interval.

A stored session is also a fragment, so the same functions extend and merge previous results. The
gap is a number of seconds, or a column that gives one for each key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from panewright.functions.clock import (
    ARRIVAL_COL,
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    micros_between,
)
from panewright.operators import combiners
from panewright.operators.combiners import Measures
from panewright.operators.joins import null_safe_join
from panewright.operators.skew import dealt, estimated_rows


def build_session_fragments(
    rows: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    time_col: str = ARRIVAL_COL,
) -> DataFrame:
    """Build one fragment per key and gap-wide time bucket, dropping rows with a null timestamp."""
    return (
        rows.where(isnotnull(time_col))
        .groupBy(*keys, floor_time(time_col, gap).alias("_slot"))
        .agg(
            *_session_bounds(time_col, time_col),
            *combiners.partial_aggregates(measures),
        )
        .drop("_slot")
    )


def label_sessions(
    fragments: DataFrame, keys: Sequence[str], gap: int, n_new_rows: int = 0
) -> DataFrame:
    """Add `session_start`. Fragments may overlap; inactivity of `gap` or more starts a new session.

    The partition count is based on the input files' size plus the `n_new_rows` from a stream.
    """
    if keys:
        fragments = dealt(fragments, keys, estimated_rows(fragments) + n_new_rows)
    window_spec = Window.partitionBy(*keys).orderBy("first_ts")
    previous_max_ts = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(previous_max_ts, "first_ts")
        < lit(gap).cast("long") * MICROS_PER_SECOND
    )
    return fragments.withColumn(
        "session_start", when(is_same_session, None).otherwise(col("first_ts"))
    ).withColumn("session_start", F.max("session_start").over(window_spec))


def merge_fragments(
    fragments: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    n_new_rows: int = 0,
) -> DataFrame:
    """Merge the fragments of each session into a single fragment."""
    return (
        label_sessions(fragments, keys, gap, n_new_rows)
        .groupBy(*keys, "session_start")
        .agg(
            *_session_bounds("first_ts", "last_ts"),
            *combiners.merge_aggregates(measures),
        )
        .drop("session_start")
    )


def finalize_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Convert merged sessions to windows that run from the first row to `gap` after the last."""
    return sessions.select(
        *keys,
        col("first_ts").alias("window_start"),
        add_seconds("last_ts", gap).alias("window_end"),
        *combiners.finished(measures),
    )


def as_fragments(rows: DataFrame, time_col: str = ARRIVAL_COL) -> DataFrame:
    """Convert each row to a single-row fragment."""
    return rows.withColumns(dict.fromkeys(["first_ts", "last_ts"], col(time_col))).drop(
        time_col
    )


def assign_sessions(
    fragments: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures | None = None,
) -> DataFrame:
    """Set each fragment's `first_ts` and `last_ts` to its session's, and add per-session `measures`.

    Intended for single rows, or fragments at a finer grain than `keys`. A hot key can have any
    number of those, so they are never sorted per key: sessions are computed from the non-empty
    time buckets and joined back on key and bucket.
    """
    measures = measures or {}
    fragments = fragments.withColumn("_slot", floor_time("first_ts", gap))
    buckets = fragments.groupBy(*keys, "_slot").agg(
        *_session_bounds("first_ts", "last_ts"), *combiners.partial_aggregates(measures)
    )
    session_spec = Window.partitionBy(*keys, "session_start")
    sessions = label_sessions(buckets, keys, gap).select(
        *keys,
        "_slot",
        col("session_start").alias("first_ts"),
        F.max("last_ts").over(session_spec).alias("last_ts"),
        *combiners.merge_over_window(measures, session_spec),
    )
    return null_safe_join(
        fragments.drop("first_ts", "last_ts"), sessions, [*keys, "_slot"]
    ).drop("_slot")


def _session_bounds(first_col: str, last_col: str) -> list[Column]:
    return [F.min(first_col).alias("first_ts"), F.max(last_col).alias("last_ts")]
