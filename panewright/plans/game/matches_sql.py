"""DuckDB SQL for games and rivalries."""

from panewright.plans import shared_sql as sql

TEAM_LEAD_CHANGES = f"""
    WITH scores AS (
        SELECT game_id, team_id, t, seq,
            row_number() OVER (PARTITION BY game_id, team_id ORDER BY t, seq) AS wins
        FROM {sql.drop_nulls(sql.ARCHIVED_BATTLES, "game_id", "team_id")}
    ), records AS (
        SELECT * FROM scores
        QUALIFY wins > coalesce(max(wins) OVER (
            PARTITION BY game_id ORDER BY t, seq, wins
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    ), changes AS (
        SELECT *, lag(team_id) OVER (PARTITION BY game_id ORDER BY wins) AS previous_team_id
        FROM records QUALIFY team_id IS DISTINCT FROM previous_team_id)
    SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY wins) - 1 AS change_index,
        make_timestamp(t) AS arrival_ts, team_id, wins, previous_team_id
    FROM changes"""

GAME_SUMMARIES = f"""
    SELECT game_id, make_timestamp(ss) AS first_ts, make_timestamp(max(t)) AS last_ts,
        count(*) AS n_battles, count(DISTINCT player_id) AS n_winners,
        first(team_id ORDER BY team_wins DESC, team_id) AS top_team_id,
        max(team_wins) AS top_team_wins
    FROM (
        SELECT *, count(*) OVER (PARTITION BY game_id, ss, team_id) AS team_wins
        FROM {sql.sessions(sql.LIVE_WINS, "game_id", 300)})
    GROUP BY game_id, ss"""

REVENGE_BATTLES = f"""
    WITH battles AS (
        SELECT DISTINCT seq, t, game_id, player_id, loser_id
        FROM {sql.LIVE_BATTLES} WHERE {sql.are_distinct_ids("player_id", "loser_id")})
    SELECT a.seq, make_timestamp(a.t) AS arrival_ts, a.game_id, a.player_id, a.loser_id,
        b.seq AS revenge_seq, make_timestamp(b.t) AS revenge_ts
    FROM battles a LEFT JOIN battles b
        ON a.game_id = b.game_id AND a.player_id = b.loser_id AND a.loser_id = b.player_id
        AND b.t > a.t AND b.t < a.t + {30 * sql.SECOND}
    QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY b.t, b.seq) = 1"""

RIVAL_GROUPS = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT player_id AS one, loser_id AS other FROM battle_history
        UNION SELECT loser_id, player_id FROM battle_history
    ), reached(player_id, origin) AS (
        SELECT one, one FROM links WHERE one <> ''
        GROUP BY one HAVING NOT coalesce(bool_or(other <> '' AND other < one), false)
        UNION
        SELECT other, origin FROM reached JOIN links ON one = player_id WHERE other > origin)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT player_id, min(origin) AS group_id FROM reached GROUP BY player_id)"""
