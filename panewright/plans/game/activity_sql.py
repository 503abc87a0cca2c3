"""DuckDB SQL for player activity."""

from panewright.plans import shared_sql as sql

_SIDES = f"""(
    SELECT player_id, game_id, t, true AS won FROM {sql.ARCHIVED_BATTLES} WHERE player_id <> ''
    UNION ALL
    SELECT loser_id, game_id, t, false FROM {sql.ARCHIVED_BATTLES} WHERE loser_id <> '')"""

PLAY_SESSIONS = f"""
    SELECT player_id, {sql.bounds("ss", "se")}, count(*) FILTER (won) AS wins,
        count(*) FILTER (NOT won) AS losses, count(DISTINCT game_id) AS n_games
    FROM {sql.sessions(_SIDES, "player_id", 30)} GROUP BY ALL"""

CONCURRENT_PLAYERS = f"""
    WITH sides AS {sql.sessions(_SIDES, "player_id", 30)}, instants AS (
        SELECT ss AS instant FROM sides
        UNION SELECT {sql.floor_to_window(f"(t + {30 * sql.SECOND})", 100)} FROM sides
    ), levels AS (
        SELECT instant, count(*) AS n FROM instants
        JOIN (SELECT DISTINCT player_id, ss, se FROM sides) ON ss <= instant AND instant < se
        GROUP BY instant)
    SELECT make_timestamp({sql.floor_to_window("instant", 100)}) AS window_start, max(n) AS peak_players,
        make_timestamp(first(instant ORDER BY n DESC, instant)) AS peak_ts
    FROM levels GROUP BY ALL"""

WIN_BURST_ALERTS = f"""
    SELECT player_id, max(burst) AS max_burst,
        make_timestamp(min(t) FILTER (burst >= 6)) AS first_alert_ts,
        count(*) FILTER (burst >= 6) AS n_alerts, count(*) AS wins
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY player_id ORDER BY t RANGE {30 * sql.SECOND - 1} PRECEDING) AS burst
        FROM (SELECT DISTINCT seq, t, player_id FROM {sql.ARCHIVED_BATTLES} WHERE player_id <> ''))
    GROUP BY player_id HAVING max_burst >= 6"""

WIN_STREAKS = f"""
    SELECT player_id, count(*) AS wins, make_timestamp(min(t)) AS first_win_ts,
        make_timestamp(max(t)) AS last_win_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY t, seq)
            - row_number() OVER (PARTITION BY player_id, won ORDER BY t, seq) AS run
        FROM (
            SELECT DISTINCT seq, t, unnest([player_id, loser_id]) AS player_id,
                unnest([true, false]) AS won
            FROM {sql.ARCHIVED_BATTLES} WHERE {sql.are_distinct_ids("player_id", "loser_id")}))
    WHERE won GROUP BY player_id, run
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY wins DESC, run) = 1"""

PLAYER_RETENTION = f"""
    WITH active AS (
        SELECT *, min(period) OVER (PARTITION BY player_id) AS cohort
        FROM (SELECT DISTINCT player_id, {sql.floor_to_window("t", 300)} AS period FROM {_SIDES})
    ), grid AS (
        SELECT *, unnest(range(cohort, last + 1, {300 * sql.SECOND})) AS period FROM (
            SELECT cohort, count(DISTINCT player_id) AS size, max(max(period)) OVER () AS last
            FROM active GROUP BY cohort))
    SELECT make_timestamp(cohort) AS cohort_start, make_timestamp(period) AS period_start,
        (period - cohort) // {300 * sql.SECOND} AS periods_since, size AS cohort_players,
        count(player_id) AS active_players, count(player_id) / size AS retention
    FROM grid LEFT JOIN active USING (cohort, period) GROUP BY cohort, period, size"""
