"""DuckDB SQL for the retail models that have an exact solution."""

PRICE_RESPONSE = """
    SELECT product_id, count(*) AS n_rows,
        regr_slope(ln(pieces_sold), ln(sell_price)) AS elasticity,
        regr_intercept(ln(pieces_sold), ln(sell_price)) AS intercept
    FROM store_history WHERE product_id IS NOT NULL AND pieces_sold > 0 AND sell_price > 0
    GROUP BY product_id HAVING count(*) >= 30 AND count(DISTINCT sell_price) > 1"""
