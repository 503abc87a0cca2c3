"""DuckDB SQL for the relay jobs."""

from panewright.plans import shared_sql as sql

RELAY = "SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, value FROM store_messages"

_MESSAGES = """(
    SELECT DISTINCT seq, epoch_us(arrival_ts) AS t, value
    FROM battle_messages WHERE value IS NOT NULL)"""

SUPPRESS_RESENDS = f"""
    SELECT first(seq ORDER BY t, seq) AS seq, make_timestamp(ss) AS arrival_ts, value,
        count(*) - 1 AS n_resends
    FROM {sql.sessions(_MESSAGES, "value", 10)} GROUP BY value, ss"""
