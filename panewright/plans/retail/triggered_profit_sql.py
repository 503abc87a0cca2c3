"""DuckDB SQL for product and store profit with window triggers."""

from panewright.plans import shared_sql as sql


def _store_and_product_panes(count: int | None = None, keep: str = "true") -> str:
    return f"""
        SELECT 'Store Profit' AS label, store_id AS result_key, {sql.PANE_COLUMNS}, n AS n_rows,
            total AS profit
        FROM {sql.panes(sql.windows(sql.CITY_SALES, 20), "store_id", "profit", count, delay=10)}
        WHERE {keep}
        UNION ALL
        SELECT 'Product Profit', product_id, {sql.bounds("ss", "se")}, 0, 'close',
            make_timestamp(se), {sql.COUNT_AND_PROFIT}
        FROM {sql.sessions(sql.CITY_SALES, "product_id", 3)} GROUP BY product_id, ss, se"""


PROFIT_DELAY_TRIGGER = _store_and_product_panes(keep="pane_index = 0")
PROFIT_EARLY_LATE_TRIGGER = _store_and_product_panes()
PROFIT_COMPOSITE_TRIGGER = _store_and_product_panes(count=5)
