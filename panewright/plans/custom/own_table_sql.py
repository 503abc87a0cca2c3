"""DuckDB SQL for sessionizing the events table."""

from panewright.plans import shared_sql as sql

_EVENTS = sql.drop_nulls(
    "(SELECT user_id, epoch_us(ts) AS t, value FROM events)", "user_id", "t"
)

USER_EVENT_SESSIONS = f"""
    SELECT user_id, {sql.bounds("ss", "se")}, count(*) AS n_events,
        sum(value) FILTER (isfinite(value)) AS total_value,
        avg(value) FILTER (isfinite(value)) AS mean_value
    FROM {sql.sessions(_EVENTS, "user_id", 1800)} GROUP BY ALL"""
