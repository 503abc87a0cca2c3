"""DuckDB SQL for the file backfill jobs."""

from panewright.plans import shared_sql as sql

_STORE_LINES = sql.split_file_lines("store_files", skip=1)
_BATTLE_LINES = sql.split_file_lines("battle_files", skip=0)

TEXT_SCAN = f"""
    SELECT 'store' AS feed, file_name, value AS line FROM {_STORE_LINES}
    UNION ALL SELECT 'battle', file_name, value FROM {_BATTLE_LINES}"""

_SALES = sql.where(
    sql.parse_sale_lines(_STORE_LINES),
    f"reject_reason IS NULL AND e IS NOT NULL AND {sql.IN_CITIES}",
)

FILE_PROFIT_BACKFILL = f"""
    SELECT 'Store Profit' AS label, store_id AS result_key, {sql.bounds("ws", "we")},
        {sql.COUNT_AND_PROFIT}
    FROM {sql.windows(_SALES, 20, time="e")} GROUP BY ALL
    UNION ALL
    SELECT 'Product Profit', product_id, {sql.bounds("ss", "se")}, {sql.COUNT_AND_PROFIT}
    FROM {sql.sessions(_SALES, "product_id", 3, "e")} GROUP BY ALL"""

FILE_BATTLE_SCORES = f"""
    SELECT {sql.BATTLE_KEY}, count(*) AS n_battles, avg(points) AS mean_points
    FROM {sql.parse_battle_lines(_BATTLE_LINES)}
    WHERE reject_reason IS NULL AND battle_time >= 10 GROUP BY ALL"""
