"""DuckDB SQL for the feed health job."""

from panewright.plans import shared_sql as sql

FEED_HEALTH = f"""
    SELECT feed, make_timestamp({sql.floor_to_window("t", 60)}) AS window_start, count(*) AS n_rows,
        count(*) - count(DISTINCT seq) AS n_redelivered,
        coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
        count(*) FILTER (reject_reason = 'no_value') AS n_no_value,
        count(*) FILTER (reject_reason = 'bad_utf8') AS n_bad_utf8,
        count(*) FILTER (reject_reason = 'too_few_fields') AS n_too_few_fields,
        count(*) FILTER (reject_reason = 'bad_integer') AS n_bad_integer,
        count(*) FILTER (reject_reason IS NULL) AS n_well_formed
    FROM (
        SELECT 'store' AS feed, seq, t, value, reject_reason FROM {sql.SALE_LINES}
        UNION ALL SELECT 'battle', seq, t, value, reject_reason FROM {sql.BATTLE_LINES})
    GROUP BY ALL"""
