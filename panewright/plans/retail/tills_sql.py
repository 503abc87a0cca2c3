"""DuckDB SQL for the till reports."""

from panewright.plans import shared_sql as sql

_IS_CLOCK_RESET = f"t - e >= {30 * 86_400 * sql.SECOND}"

TILL_CLOCK_AUDIT = f"""
    SELECT store_id, make_timestamp({sql.floor_to_window("t", 3600)}) AS window_start, count(*) AS n_rows,
        count(*) - count(e) AS n_undated, count(*) FILTER (e > t) AS n_ahead,
        count(*) FILTER ({_IS_CLOCK_RESET}) AS n_reset,
        count(*) FILTER (t >= {sql.floor_to_window("e", 20)} + {20 * sql.SECOND} AND NOT {_IS_CLOCK_RESET}) AS n_late,
        min(t - e) / {sql.SECOND} AS least_delay_seconds
    FROM {sql.drop_nulls(sql.ARCHIVED_SALES, "store_id")} GROUP BY ALL"""

_BACKLOG_SALES = sql.where(
    sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "profit"),
    f"t - e >= {60 * sql.SECOND} AND NOT {_IS_CLOCK_RESET}",
)

STORE_BACKLOG_FLUSHES = f"""
    SELECT store_id, {sql.bounds("ss", "se")}, {sql.COUNT_AND_PROFIT},
        make_timestamp(min(e)) AS first_sale_ts, make_timestamp(max(e)) AS last_sale_ts
    FROM {sql.sessions(_BACKLOG_SALES, "store_id", 10)} GROUP BY ALL HAVING count(*) >= 5"""
