"""DuckDB SQL for the retail serving tables, computed over the union of archived and live sales."""

from panewright.plans import shared_sql as sql

_SALES = f"""(
    SELECT * FROM (
        SELECT store_id, store_location, product_id, t, e, profit, false AS live
        FROM {sql.ARCHIVED_SALES}
        UNION ALL
        SELECT store_id, store_location, product_id, t, e, profit, true FROM {sql.LIVE_SALES})
    WHERE {sql.IN_CITIES} AND e IS NOT NULL AND profit IS NOT NULL)"""

_MEASURES = "count(*) AS n_rows, count(*) FILTER (live) AS n_live, sum(profit)::BIGINT AS profit"

STORE_PROFIT_UPSERT = f"""
    SELECT store_id, {sql.bounds("ws", "we")}, {_MEASURES},
        make_timestamp(max(t)) AS last_arrival_ts
    FROM {sql.windows(sql.drop_nulls(_SALES, "store_id"), 20, time="e")} GROUP BY ALL"""

PRODUCT_SESSION_MERGE = f"""
    SELECT product_id, {sql.bounds("ss", "se")}, {_MEASURES}
    FROM {sql.sessions(sql.drop_nulls(_SALES, "product_id"), "product_id", 3, "e")} GROUP BY ALL"""
