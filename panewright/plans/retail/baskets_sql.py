"""DuckDB SQL for market basket analysis."""

from panewright.plans import shared_sql as sql

_VALID_SALES = sql.where(
    sql.ARCHIVED_SALES,
    "store_id <> '' AND product_id <> '' AND e IS NOT NULL AND pieces_sold > 0",
)

PRODUCTS_SOLD_TOGETHER = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM (
            SELECT DISTINCT store_id, ss, product_id
            FROM {sql.sessions(_VALID_SALES, "store_id", 3, time="e")}))
    SELECT *, n_together * n_baskets / (n_a * n_b) AS lift FROM (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_together,
            a.n AS n_a, b.n AS n_b, (SELECT count(DISTINCT (store_id, ss)) FROM items) AS n_baskets
        FROM items a JOIN items b USING (store_id, ss) WHERE a.product_id < b.product_id
        GROUP BY product_a, product_b, n_a, n_b)
    WHERE n_together >= 3 AND n_together * 1000 >= n_baskets"""
