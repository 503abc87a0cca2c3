"""DuckDB SQL for the profit subscriber ledger."""

from panewright.plans.retail.profit_sql import PRODUCT_AND_STORE_PROFIT

PROFIT_SUBSCRIBER_LEDGER = f"""
    SELECT label, result_key, count(*) AS n_messages, sum(profit)::BIGINT AS profit,
        min(profit) AS min_profit, max(profit) AS max_profit
    FROM ({PRODUCT_AND_STORE_PROFIT}) GROUP BY ALL"""
