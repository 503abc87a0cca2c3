"""DuckDB SQL for the tuning reports."""

from panewright.plans import shared_sql as sql

SOURCE_WATERMARK = f"""
    WITH sales AS {sql.windows(sql.drop_nulls(sql.ARCHIVED_SALES, "e"), 10)}, marks AS (
        SELECT ws, max(max(least(t, e))) OVER (
            ORDER BY ws ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - {10 * sql.SECOND} AS mark
        FROM sales GROUP BY ws)
    SELECT make_timestamp(ws) AS step_start, make_timestamp(mark) AS watermark_ts,
        count(*) AS n_rows, count(*) FILTER (e < mark) AS n_behind,
        count(*) FILTER ({sql.floor_to_window("e", 20)} + {20 * sql.SECOND} <= mark) AS n_expired
    FROM sales JOIN marks USING (ws) GROUP BY ALL"""

_TIMED_SALES = sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "e", "profit")

CLOCK_RECONCILIATION = f"""
    SELECT store_id, make_timestamp(ws) AS window_start,
        coalesce(a.n_rows, 0) AS arrival_rows, coalesce(a.profit, 0) AS arrival_profit,
        coalesce(b.n_rows, 0) AS event_rows, coalesce(b.profit, 0) AS event_profit,
        arrival_profit - event_profit AS difference
    FROM (
        SELECT store_id, ws, {sql.COUNT_AND_PROFIT}
        FROM {sql.windows(_TIMED_SALES, 20)} GROUP BY ALL) a
    FULL JOIN (
        SELECT store_id, ws, {sql.COUNT_AND_PROFIT}
        FROM {sql.windows(_TIMED_SALES, 20, time="e")} GROUP BY ALL) b USING (store_id, ws)
    WHERE arrival_rows <> event_rows OR difference <> 0"""

_PER_GAP = f"""(
    SELECT product_id, t, unnest([1, 3, 10, 30, 100]) AS gap_seconds
    FROM {sql.ARCHIVED_SALES} WHERE product_id IS NOT NULL)"""

SESSION_GAP_SWEEP = f"""
    SELECT gap_seconds, count(*) AS n_sessions, count(*) FILTER (n = 1) AS n_single,
        max(n) AS max_rows, avg(span) AS mean_seconds, max(span) AS max_seconds
    FROM (
        SELECT gap_seconds, count(*) AS n, (se - ss) / {sql.SECOND} AS span
        FROM {sql.sessions(_PER_GAP, "product_id, gap_seconds", "gap_seconds")}
        GROUP BY product_id, gap_seconds, ss, se)
    GROUP BY ALL"""

_STORE_WINDOWS = sql.windows(sql.drop_nulls(sql.ARCHIVED_SALES, "store_id"), 20)


def _policy_summary(name: str, sent: str = "true", **trigger) -> str:
    return f"""
        SELECT store_id, '{name}' AS policy, count(*) FILTER ({sent}) AS n_panes,
            (sum(n) FILTER ({sent}))::BIGINT AS n_reported, sum(n)::BIGINT - n_reported AS n_lost,
            sum(n * (fired - ws) - total) FILTER ({sent}) / n_reported / {sql.SECOND}
                AS mean_wait_seconds
        FROM {sql.panes(_STORE_WINDOWS, "store_id", "t - ws", **trigger)} GROUP BY store_id"""


TRIGGER_POLICY_COMPARISON = f"""
    {_policy_summary("on_close")}
    UNION ALL {_policy_summary("early", delay=10)}
    UNION ALL {_policy_summary("once", sent="pane_index = 0", delay=10)}
    UNION ALL {_policy_summary("count_or_delay", count=5, delay=10)}"""
