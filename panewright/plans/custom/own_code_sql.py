"""DuckDB SQL for the custom jobs with their default example functions."""

from panewright.plans import shared_sql as sql

CUSTOM_MAP_FILTER = f"""
    SELECT coalesce(nullif(product_category, ''), 'unknown') AS category, {sql.bounds("ws", "we")},
        count(*) AS n_rows, sum(-profit)::BIGINT AS loss
    FROM {sql.windows(sql.ARCHIVED_SALES, 20)}
    WHERE pieces_sold > 0 AND sell_price < buy_rate GROUP BY ALL"""

_SALES = sql.drop_nulls(sql.ARCHIVED_SALES, "store_id", "profit")

CUSTOM_COMBINER = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS window_kind, store_id, {bounds},
        first(profit ORDER BY abs(profit) DESC, profit DESC) AS extreme_profit
    FROM {relation} GROUP BY ALL"""
    for kind, relation, bounds in (
        ("tumbling", sql.windows(_SALES, 20), sql.bounds("ws", "we")),
        ("sliding", sql.windows(_SALES, 30, 10), sql.bounds("ws", "we")),
        ("session", sql.sessions(_SALES, "store_id", 3), sql.bounds("ss", "se")),
    )
)

_WINS = f"""(
    SELECT t, unnest([
        concat('Player ,', player_id, ',', player_name), concat('Team ,', team_id, ',', team_name)
    ]) AS score_key
    FROM {sql.ARCHIVED_BATTLES})"""

FLAT_MAP_FIELDS = f"""
    SELECT score_key, make_timestamp(ws) AS window_start, unnest([0, 1, 2]) AS field_index,
        unnest([score_key, wins::VARCHAR, replace(stamp, '.000000', '')]) AS message
    FROM (
        SELECT score_key, ws, count(*) AS wins,
            strftime(make_timestamp(max(t)), '%Y-%m-%d %H:%M:%S.%f') AS stamp
        FROM {sql.windows(_WINS, 100)} GROUP BY ALL)"""

_PRICED_SALES = sql.windows(
    sql.where(
        sql.drop_nulls(sql.ARCHIVED_SALES, "store_id"),
        "pieces_sold > 0 AND buy_rate > 0 AND sell_price > 0",
    ),
    20,
)

TRIGGERED_AGGREGATE = f"""
    SELECT mode, store_id, {sql.PANE_COLUMNS}, count(*) AS n_rows,
        sum(pieces_sold * markup) / sum(pieces_sold) AS mean_markup, min(markup) AS min_markup
    FROM (
        SELECT *, unnest(['discarding', 'accumulating']) AS mode,
            unnest([running_n - n, 0]) AS left_out
        FROM {sql.panes(_PRICED_SALES, "store_id", count=5, delay=10)})
    JOIN (
        SELECT store_id, ws, pieces_sold, sell_price / buy_rate AS markup,
            row_number() OVER (PARTITION BY store_id, ws ORDER BY t, seq) AS place
        FROM {_PRICED_SALES}) USING (store_id, ws)
    WHERE place > left_out AND place <= running_n GROUP BY ALL"""
