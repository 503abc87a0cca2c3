"""DuckDB SQL for the profit reports."""

from panewright.plans import shared_sql as sql

_SALES = sql.drop_nulls(sql.ARCHIVED_SALES, "profit")
_STORE_WINDOWS = sql.windows(sql.drop_nulls(_SALES, "store_id"), 20)

TOP_PRODUCTS_PER_WINDOW = f"""
    SELECT store_location, {sql.bounds("ws", "we")},
        (row_number() OVER (PARTITION BY store_location, ws ORDER BY profit DESC, product_id))::INT
            AS place,
        product_id, n_rows, profit
    FROM (
        SELECT store_location, product_id, ws, we, {sql.COUNT_AND_PROFIT}
        FROM {sql.windows(sql.CITY_SALES, 300)} GROUP BY ALL)
    QUALIFY place <= 5"""

LOCATION_CATEGORY_PROFIT = " UNION ALL ".join(
    f"""
    SELECT make_timestamp(ws) AS window_start, '{grain}' AS grain, {city} AS store_location,
        {category} AS product_category, count(*) AS n_rows,
        count(*) FILTER (profit < 0) AS n_losses, sum(pieces_sold)::BIGINT AS pieces,
        sum(profit)::BIGINT AS profit
    FROM {sql.windows(_SALES, 3600)} GROUP BY 1, 2, 3, 4"""
    for grain, city, category in (
        ("category", "store_location", "product_category"),
        ("location", "store_location", "NULL"),
        ("chain", "NULL", "NULL"),
    )
)

STORE_PROFIT_TREND = f"""
    WITH sums AS (
        SELECT store_id, ws, we, sum(profit)::BIGINT AS profit FROM {_STORE_WINDOWS} GROUP BY ALL)
    SELECT a.store_id, make_timestamp(a.ws) AS window_start, a.profit,
        coalesce(b.profit, 0) AS previous_profit, a.profit - previous_profit AS profit_change,
        (sum(a.profit) OVER (
            PARTITION BY a.store_id, make_timestamp(a.ws)::DATE ORDER BY a.ws
        ))::BIGINT AS day_profit
    FROM sums a LEFT JOIN sums b ON a.store_id = b.store_id AND a.ws = b.we"""

_ATTRIBUTABLE_SALES = sql.where(
    _STORE_WINDOWS, f"product_id IS NOT NULL AND {sql.IN_CITIES}"
)

SESSION_WINDOW_ATTRIBUTION = f"""
    SELECT product_id, make_timestamp(ss) AS session_start, store_id,
        make_timestamp(ws) AS window_start, sum(profit)::BIGINT AS shared_profit,
        (sum(sum(profit)) OVER (PARTITION BY product_id, ss))::BIGINT AS session_profit,
        (sum(sum(profit)) OVER (PARTITION BY store_id, ws))::BIGINT AS window_profit
    FROM {sql.sessions(_ATTRIBUTABLE_SALES, "product_id", 3)} GROUP BY product_id, ss, store_id, ws"""
