"""DuckDB SQL for battle scoring."""

from panewright.plans import shared_sql as sql

_CONCATENATED_KEY = "concat({})".format(sql.BATTLE_KEY.replace(",", ", ',',"))

WEAPON_SESSION_SCORE = f"""
    SELECT {sql.BATTLE_KEY}, {sql.bounds("ss", "se")}, sum(points) / count(*) AS mean_points
    FROM {sql.sessions(sql.SCORED_BATTLES, sql.BATTLE_KEY, 30)} GROUP BY ALL"""

WEAPON_SCORE_CLUSTER_JOB = f"""
    SELECT '(' || {sql.quoted(_CONCATENATED_KEY)} || ', ' || mean_points || ')' AS message
    FROM ({WEAPON_SESSION_SCORE})"""

SESSION_EARLY_PANES = f"""
    SELECT game_id, player_id, weapon, make_timestamp(ss) AS window_start,
        (n_battles - 1) // 5 AS pane_index, if(n_battles % 5 = 0, 'count', 'close') AS fire_reason,
        make_timestamp(if(n_battles % 5 = 0, t, se)) AS fire_ts, n_battles, mean_points
    FROM (
        SELECT *, count(*) OVER so_far AS n_battles, avg(points) OVER so_far AS mean_points,
            count(*) OVER (PARTITION BY game_id, player_id, weapon, ss) AS size
        FROM {sql.sessions(sql.SCORED_BATTLES, "game_id, player_id, weapon", 30)}
        WINDOW so_far AS (
            PARTITION BY game_id, player_id, weapon, ss ORDER BY t, seq ROWS UNBOUNDED PRECEDING))
    WHERE n_battles % 5 = 0 OR n_battles = size"""

BATTLE_POINTS = f"""
    SELECT seq, {_CONCATENATED_KEY} AS battle_key, {sql.WEAPON_POINTS} AS weapon_points,
        {sql.TIME_POINTS} AS time_points, {sql.MAP_POINTS} AS map_points, {sql.POINTS} AS points
    FROM battle_history"""

BEST_WEAPON_PER_PLAYER = f"""
    SELECT *, count(*) OVER (PARTITION BY player_id) AS n_weapons FROM (
        SELECT player_id, weapon, count(points) AS n_battles,
            sum(points) / count(points) AS mean_points
        FROM (SELECT *, {sql.POINTS} AS points FROM battle_history)
        WHERE player_id IS NOT NULL AND weapon IS NOT NULL GROUP BY ALL HAVING n_battles >= 3)
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY mean_points DESC, n_battles DESC, weapon) = 1"""

WEAPON_MATCHUPS = f"""
    SELECT least(weapon, loser_weapon) AS weapon_a, greatest(weapon, loser_weapon) AS weapon_b,
        count(*) FILTER (weapon < loser_weapon) AS wins_a,
        count(*) FILTER (weapon > loser_weapon) AS wins_b, wins_a / count(*) AS win_rate_a,
        avg(battle_time) FILTER (battle_time >= 10) AS mean_battle_time
    FROM battle_history WHERE {sql.are_distinct_ids("weapon", "loser_weapon")} GROUP BY 1, 2"""
