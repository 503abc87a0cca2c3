"""DuckDB SQL for the win counts."""

from panewright.plans import shared_sql as sql

_KEY = "scope, entity_id, entity_name"
_WINS = sql.windows(
    f"""(
    SELECT seq, t, unnest(['Player', 'Team']) AS scope, unnest([player_id, team_id]) AS entity_id,
        unnest([player_name, team_name]) AS entity_name
    FROM {sql.LIVE_WINS})""",
    100,
)

PLAYER_TEAM_SCORES = f"""
    SELECT {_KEY}, {sql.PANE_COLUMNS}, running_n AS wins
    FROM {sql.panes(_WINS, _KEY, count=60, delay=30)}"""

_ALL_TIME = f"(SELECT *, 0 AS ws, {2**62} AS we FROM {sql.LIVE_WINS})"

ALL_TIME_TEAM_WINS = f"""
    SELECT team_id, pane_index, fire_reason, make_timestamp(fired) AS fire_ts, n AS new_wins,
        running_n AS wins
    FROM {sql.panes(_ALL_TIME, "team_id", count=60, delay=30)}"""

FINAL_SCORES = f"""
    SELECT {_KEY}, {sql.bounds("ws", "we")}, count(*) AS wins FROM {_WINS} GROUP BY ALL"""

LEADERBOARDS = f"""
    SELECT scope, window_start, window_end,
        (row_number() OVER (
            PARTITION BY scope, window_start ORDER BY wins DESC, entity_id, entity_name
        ))::INT AS place,
        entity_id, entity_name, wins
    FROM ({FINAL_SCORES}) QUALIFY place <= 10"""

PLAYER_SHARE_OF_TEAM = f"""
    SELECT *, wins / team_wins AS win_share FROM (
        SELECT team_id, player_id, make_timestamp(ws) AS window_start, count(*) AS wins,
            (sum(count(*)) OVER (PARTITION BY team_id, ws))::BIGINT AS team_wins
        FROM {sql.windows(sql.LIVE_WINS, 100)} GROUP BY team_id, player_id, ws)"""

PLAYER_TOTALS_UPSERT = f"""
    SELECT player_id, player_name, team_id, team_name, count(*) OVER player AS wins,
        make_timestamp(min(t) OVER player) AS first_win_ts, make_timestamp(t) AS last_win_ts
    FROM (
        SELECT seq, t, {sql.BATTLE_KEY}, false AS live
        FROM {sql.ARCHIVED_BATTLES} WHERE player_id IS NOT NULL
        UNION ALL SELECT seq, t, {sql.BATTLE_KEY}, true FROM {sql.LIVE_WINS})
    WINDOW player AS (PARTITION BY player_id)
    QUALIFY row_number() OVER (player ORDER BY t DESC, seq DESC, live DESC) = 1"""
