"""DuckDB SQL for the emission policies."""

from panewright.plans import shared_sql as sql

_SALES = sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "profit")
_ARRIVAL_TIME_WINDOWS = sql.windows(_SALES, 20)
_EVENT_TIME_WINDOWS = sql.windows(sql.drop_nulls(_SALES, "e"), 20, time="e")


def _incremental_panes(source_sql: str, **trigger_kwargs) -> str:
    return f"""
        SELECT store_id, {sql.PANE_COLUMNS}, n AS n_rows, total AS profit
        FROM {sql.panes(source_sql, "store_id", "profit", **trigger_kwargs)}"""


EMIT_EARLY = _incremental_panes(_ARRIVAL_TIME_WINDOWS, delay=10)
EMIT_ONCE_AFTER_DELAY = f"{EMIT_EARLY} WHERE pane_index = 0"
EMIT_ON_COUNT = _incremental_panes(_ARRIVAL_TIME_WINDOWS, count=5)
EMIT_COUNT_OR_DELAY = _incremental_panes(_ARRIVAL_TIME_WINDOWS, count=5, delay=10)
EMIT_COUNT_AND_DELAY = _incremental_panes(
    _ARRIVAL_TIME_WINDOWS, count=5, delay=10, both=True
)
EMIT_LATE = _incremental_panes(_EVENT_TIME_WINDOWS, delay=10, lateness=120)

SLIDING_EARLY_PANES = f"""
    SELECT store_id, {sql.PANE_COLUMNS}, running_n AS n_rows, running_total AS profit
    FROM {sql.panes(sql.windows(_SALES, 30, 10), "store_id", "profit", count=5, delay=10)}"""

LATE_PROFIT_CORRECTIONS = f"""
    SELECT store_id, {sql.PANE_COLUMNS}, running_n AS n_rows, running_total AS profit,
        lag(running_total) OVER (PARTITION BY store_id, ws ORDER BY pane_index) AS replaced_profit
    FROM {sql.panes(_EVENT_TIME_WINDOWS, "store_id", "profit", lateness=120)}"""
