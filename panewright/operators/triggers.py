"""Triggers control when a window emits results. Each result for a key and window is a *pane*."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct


@dataclass(frozen=True)
class Trigger:
    """Defines how a window's rows, ordered by `arrival_ts` and then `seq`, are split into panes.

    A pane opens with the first row that has not been emitted yet. It fires

    - on its `count`-th row, at that row's arrival time (reason `count`), or
    - `delay` seconds after its first row (`delay`); a row exactly at the deadline opens the next pane,

    whichever comes first or, with `require_both`, last. A pane that is still open fires at the
    window's end (`close`), so the default trigger gives one pane per window. Late rows fire in
    groups of `late_count` (`late_count`), and the remainder when the window expires (`expiry`).
    Panes are never empty. With `once`, a window emits only its first pane and drops the other rows.

    Timing is based on the arrival timestamps in the data, so the panes are deterministic.
    """

    count: int | None = None
    delay: int | None = None
    require_both: bool = False
    late_count: int | None = None
    once: bool = False

    def __post_init__(self):
        if any(
            n is not None and n < 1 for n in (self.count, self.delay, self.late_count)
        ):
            raise ValueError("count, delay and late_count must be positive")
        if self.require_both and not (self.count and self.delay):
            raise ValueError("require_both needs a count and a delay")


def firing_struct(reason: str, fire_ts: Column) -> Column:
    """Build a struct of `fire_reason` and `fire_ts`."""
    return struct(lit(reason).alias("fire_reason"), fire_ts.alias("fire_ts"))
