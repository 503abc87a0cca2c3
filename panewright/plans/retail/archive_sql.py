"""DuckDB SQL for windowed aggregations over the sales archive."""

from panewright.plans import shared_sql as sql

_STORE_SALES = sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "profit")
_PRODUCT_SALES = sql.drop_nulls(sql.ARCHIVED_SALES, "product_id", "profit")

TUMBLING_WINDOW = f"""
    SELECT store_id, {sql.bounds("ws", "we")}, {sql.COUNT_AND_PROFIT}
    FROM {sql.windows(_STORE_SALES, 20)} GROUP BY ALL"""

SLIDING_WINDOW = f"""
    SELECT store_id, {sql.bounds("ws", "we")}, {sql.COUNT_AND_PROFIT}
    FROM {sql.windows(_STORE_SALES, 30, 10)} GROUP BY ALL"""

SESSION_WINDOW = f"""
    SELECT product_id, {sql.bounds("ss", "se")}, {sql.COUNT_AND_PROFIT}
    FROM {sql.sessions(_PRODUCT_SALES, "product_id", 3)} GROUP BY ALL"""
