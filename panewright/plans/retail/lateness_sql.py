"""DuckDB SQL for the lateness reports."""

from panewright.plans import shared_sql as sql

_ARCHIVED_WINDOWS = sql.windows(
    sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "e"), 20, time="e"
)
_IS_DROPPED = f"t >= we + lateness_seconds::BIGINT * {sql.SECOND}"

LATENESS_TRADEOFF = " UNION ALL ".join(f"""
    SELECT {seconds} AS lateness_seconds, count(*) FILTER (t < we) AS n_on_time,
        count(*) FILTER (t >= we AND NOT dropped) AS n_late_kept,
        count(*) FILTER (dropped) AS n_dropped,
        coalesce(sum(profit) FILTER (dropped), 0)::BIGINT AS dropped_profit,
        count(DISTINCT (store_id, we)) FILTER (dropped) AS n_windows_short
    FROM (SELECT *, t >= we + {seconds * sql.SECOND} AS dropped FROM {_ARCHIVED_WINDOWS})
    WHERE profit IS NOT NULL""" for seconds in (0, 10, 30, 120, 600, 3600))

ADAPTIVE_LATENESS = f"""
    WITH needs AS (
        SELECT store_id, if(t < we, 0, (t - we) // {sql.SECOND} + 1) AS needed FROM {_ARCHIVED_WINDOWS}
    ), learned AS (
        SELECT store_id, list_sort(list(needed))[(95 * count(*) + 99) // 100] AS own
        FROM needs GROUP BY ROLLUP (store_id) HAVING count(*) >= 50 OR grouping(store_id) = 1
    )
    SELECT store_id, lateness_seconds, own IS NOT NULL AS own_value, count(*) AS n_rows,
        count(*) FILTER ({_IS_DROPPED}) AS n_dropped
    FROM (
        SELECT *,
            coalesce(own, (SELECT own FROM learned WHERE store_id IS NULL), 0) AS lateness_seconds
        FROM {sql.windows(sql.drop_nulls(sql.LIVE_SALES, "e"), 20, time="e")}
        LEFT JOIN learned USING (store_id))
    GROUP BY ALL"""
