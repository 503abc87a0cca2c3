"""DuckDB SQL for profit from the live sales stream."""

from panewright.plans import shared_sql as sql

ROW_PROFIT = f"""
    SELECT seq, make_timestamp(t) AS arrival_ts, store_id, store_location, product_id, profit
    FROM {sql.CITY_SALES}"""

STORE_PROFIT_TUMBLING = f"""
    SELECT *, '(' || {sql.quoted("store_id")} || ', ' || profit || ')' AS message FROM (
        SELECT store_id, {sql.bounds("ws", "we")}, sum(profit)::BIGINT AS profit
        FROM {sql.windows(sql.CITY_SALES, 20)} GROUP BY ALL)"""

STORE_PROFIT_SLIDING = f"""
    SELECT store_id, {sql.bounds("ws", "we")}, sum(profit)::BIGINT AS profit
    FROM {sql.windows(sql.CITY_SALES, 30, 10)} GROUP BY ALL"""

PRODUCT_AND_STORE_PROFIT = f"""
    SELECT 'Store Profit' AS label, store_id AS result_key, window_start, window_end, profit
    FROM ({STORE_PROFIT_TUMBLING})
    UNION ALL
    SELECT 'Product Profit', product_id, {sql.bounds("ss", "se")}, sum(profit)::BIGINT
    FROM {sql.sessions(sql.CITY_SALES, "product_id", 3)} GROUP BY ALL"""

STORE_PROFIT_DEDUPLICATED = f"""
    SELECT store_id, {sql.bounds("ws", "we")}, count(*) AS n_messages, sum(profit)::BIGINT AS profit
    FROM (SELECT DISTINCT ON (seq) * FROM {sql.windows(sql.CITY_SALES, 20)}) GROUP BY ALL"""

PROFIT_ROLLUP = f"""
    SELECT store_id, size_seconds,
        {sql.bounds("opens", f"opens + size_seconds::BIGINT * {sql.SECOND}")},
        sum(n_rows)::BIGINT AS n_rows, sum(profit)::BIGINT AS profit,
        sum(profit) / sum(n_rows) AS mean_profit, max(profit) AS peak_profit
    FROM (
        SELECT *, {sql.floor_to_window("ws", "size_seconds")} AS opens FROM (
            SELECT *, unnest([20, 300, 3600]) AS size_seconds FROM (
                SELECT store_id, ws, {sql.COUNT_AND_PROFIT}
                FROM {sql.windows(sql.CITY_SALES, 20)} GROUP BY ALL)))
    GROUP BY store_id, size_seconds, opens"""
