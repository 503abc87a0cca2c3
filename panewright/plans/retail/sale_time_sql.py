"""DuckDB SQL for profit by event time."""

from panewright.plans import shared_sql as sql

_SALES = sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "e", "profit")

DROP_LATE_ROWS = f"""
    SELECT store_id, {sql.bounds("ws", "we")}, {sql.COUNT_AND_PROFIT}
    FROM {sql.windows(_SALES, 20, time="e")} WHERE t < we GROUP BY ALL"""

EVENT_TIME_SLIDING = f"""
    SELECT store_id, {sql.bounds("ws", "we")}, {sql.COUNT_AND_PROFIT}, avg(profit) AS mean_profit
    FROM {sql.windows(_SALES, 30, 10, "e")} WHERE t < we GROUP BY ALL"""

_ACCEPTED_SALES = sql.where(
    sql.drop_nulls(sql.ARCHIVED_SALES, "product_id", "profit"),
    f"t < e + {123 * sql.SECOND}",
)

EVENT_TIME_SESSIONS = f"""
    SELECT product_id, {sql.bounds("ss", "se")}, {sql.COUNT_AND_PROFIT}
    FROM {sql.sessions(_ACCEPTED_SALES, "product_id", 3, "e")} GROUP BY ALL"""
