"""DuckDB SQL for the store alerts."""

from panewright.plans import shared_sql as sql

LOSS_STREAK_ALERTS = f"""
    SELECT store_id, make_timestamp(min(ws)) AS streak_start, make_timestamp(max(we)) AS streak_end,
        count(*) AS n_windows, sum(profit)::BIGINT AS profit
    FROM (
        SELECT store_id, ws, we, sum(profit) AS profit,
            ws - {20 * sql.SECOND} * row_number() OVER (PARTITION BY store_id ORDER BY ws) AS run
        FROM {sql.windows(sql.CITY_SALES, 20)} GROUP BY store_id, ws, we HAVING sum(profit) < 0)
    GROUP BY store_id, run HAVING count(*) >= 3"""

STORE_SILENCE_ALERTS = f"""
    SELECT store_id, make_timestamp(t) AS last_seen_ts,
        make_timestamp(t + {120 * sql.SECOND}) AS alert_ts
    FROM {sql.LIVE_SALES}
    QUALIFY coalesce(lead(t) OVER (PARTITION BY store_id ORDER BY t), max(t) OVER ()) - t
        >= {120 * sql.SECOND}"""

PROFIT_SPIKE_ALERTS = f"""
    SELECT store_id, make_timestamp(ws) AS window_start, profit, median_profit,
        list_sort([abs(earlier - median_profit) FOR earlier IN past])[5] AS spread
    FROM (
        SELECT *, list_sort(past)[5] AS median_profit FROM (
            SELECT *, list(profit) OVER (
                PARTITION BY store_id ORDER BY ws ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS past
            FROM (
                SELECT store_id, ws, sum(profit)::BIGINT AS profit
                FROM {sql.windows(sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "profit"), 20)}
                GROUP BY ALL)))
    WHERE len(past) = 9 AND spread > 0 AND abs(profit - median_profit) > 10 * spread"""
