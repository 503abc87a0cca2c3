"""DuckDB SQL for the SCD Type 2 history of player names and teams."""

from panewright.plans import shared_sql as sql


def _player_observations(battles: str, live: str) -> str:
    return f"""
        SELECT t, seq, {live} AS live, unnest([false, true]) AS lost,
            unnest([player_id, loser_id]) AS player_id,
            unnest([player_name, loser_name]) AS player_name,
            unnest([team_id, loser_team_id]) AS team_id
        FROM {battles}"""


PLAYER_ROSTER_HISTORY = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY t, seq, live, lost) AS n
        FROM ({_player_observations(sql.ARCHIVED_BATTLES, "false")}
            UNION {_player_observations(sql.LIVE_BATTLES, "true")})
        WHERE player_id <> '' AND player_name <> '' AND team_id <> ''
    ), islands AS (
        SELECT *, n - row_number() OVER (
            PARTITION BY player_id, player_name, team_id ORDER BY n) AS island
        FROM numbered)
    SELECT player_id, row_number() OVER in_order - 1 AS version_index, player_name, team_id,
        make_timestamp(min(t)) AS valid_from,
        make_timestamp(lead(min(t)) OVER in_order) AS valid_to, count(*) AS n_sightings
    FROM islands GROUP BY player_id, player_name, team_id, island
    WINDOW in_order AS (PARTITION BY player_id ORDER BY min(n))"""
