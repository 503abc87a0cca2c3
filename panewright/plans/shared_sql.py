"""Shared SQL fragments for the reference queries that the jobs are tested against.

Each job module has a sibling `*_sql` module that defines its expected results in plain DuckDB SQL
over the input tables. These queries are not written to scale and are only run by the tests.

Timestamps are epoch microseconds: `t` is the arrival time and `e` is the event time of the sale.
"""

SECOND = 1_000_000

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]"

IN_CITIES = "store_location IN ('Bangalore', 'Mumbai')"

WEAPON_POINTS = """CASE WHEN winner_rank::HUGEINT - loser_rank > 6 THEN 3
    WHEN winner_rank::HUGEINT - loser_rank > 3 THEN 2
    WHEN winner_rank::HUGEINT - loser_rank <= 3 THEN 1 END::BIGINT"""
TIME_POINTS = """CASE WHEN battle_time BETWEEN 10 AND 20 THEN 4
    WHEN battle_time BETWEEN 21 AND 30 THEN 3
    WHEN battle_time BETWEEN 31 AND 40 THEN 2
    WHEN battle_time > 40 THEN 1 END::BIGINT"""
MAP_POINTS = (
    "CASE winner_map = loser_map WHEN true THEN 0 WHEN false THEN 3 END::BIGINT"
)
POINTS = f"{WEAPON_POINTS} + {TIME_POINTS} + {MAP_POINTS}"


def floor_to_window(time: str, size_seconds: int | str) -> str:
    """Return SQL for the start of the epoch-aligned window containing `time`."""
    size_micros = f"({size_seconds}::BIGINT * {SECOND})"
    return f"({time} - ({time} % {size_micros} + {size_micros}) % {size_micros})"


def bounds(start: str, end: str) -> str:
    """Return SQL for the `window_start` and `window_end` columns."""
    return (
        f"make_timestamp({start}) AS window_start, make_timestamp({end}) AS window_end"
    )


def quoted(text: str) -> str:
    """Return SQL that quotes and escapes `text` as it appears in a published message."""
    escaped = rf"replace({text}, '\', '\\')"
    return rf"""CASE WHEN contains({text}, '''') AND NOT contains({text}, '"')
        THEN '"' || {escaped} || '"' ELSE '''' || replace({escaped}, '''', '\''') || '''' END"""


def windows(rows: str, size: int, period: int | None = None, time: str = "t") -> str:
    """Return SQL that emits each row once per window containing it, with bounds `ws` and `we`."""
    period = period or size
    return f"""(
        SELECT *, {floor_to_window(time, period)} - back * {period * SECOND} AS ws, ws + {size * SECOND} AS we
        FROM (SELECT *, unnest(range({size // period})) AS back FROM {rows}))"""


def sessions(rows: str, keys: str, gap: int | str, time: str = "t") -> str:
    """Return SQL that assigns each row to a session window, with bounds `ss` and `se`."""
    gap_micros = f"{gap}::BIGINT * {SECOND}"
    return f"""(
        SELECT *, max({time}) OVER (PARTITION BY {keys}, ss) + {gap_micros} AS se FROM (
            SELECT *, max(opens) OVER (PARTITION BY {keys} ORDER BY {time}) AS ss FROM (
                SELECT *, CASE
                    WHEN {time} - lag({time}) OVER (PARTITION BY {keys} ORDER BY {time}) < {gap_micros}
                    THEN NULL ELSE {time} END AS opens
                FROM {rows})))"""


def panes(
    rows: str,
    keys: str,
    value: str = "0",
    count: int | None = None,
    delay: int | None = None,
    both: bool = False,
    lateness: int = 0,
) -> str:
    """Return SQL that computes the panes of windowed `rows` by replaying each window row by row.

    The output includes `pane_index`, `fire_reason`, `fired`, the per-pane `n` and `total`, and the
    cumulative `running_n` and `running_total`. The late trigger fires after every two late rows.
    """
    no_limit = 10**15
    count = count or no_limit
    delay_micros = delay * SECOND if delay else no_limit
    group_keys = f"{keys}, ws, we"
    trigger_op = "AND" if both else "OR"
    fires_on_timer = (
        f"n >= {count} AND latest < opened + {delay_micros}" if both else f"n < {count}"
    )
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT {group_keys}, t, {value} AS v, dense_rank() OVER (ORDER BY {group_keys}) AS g,
                row_number() OVER (PARTITION BY {group_keys} ORDER BY t, seq) AS i
            FROM {rows} WHERE t < we + {lateness * SECOND}
        ), replay(g, i, pane_index, opened, held) AS (
            SELECT g, i, 0::BIGINT, t, 1::BIGINT FROM numbered WHERE i = 1
            UNION ALL
            SELECT g, i, pane_index + fresh::INT, if(fresh, t, opened), if(fresh, 1, held + 1)
            FROM (
                SELECT r.g, n.i, t, pane_index, opened, held, CASE
                    WHEN t >= we THEN opened < we OR held = 2
                    ELSE held >= {count} {trigger_op} t >= opened + {delay_micros} END AS fresh
                FROM replay r JOIN numbered n ON n.g = r.g AND n.i = r.i + 1)
        )
        SELECT *,
            CASE WHEN opened >= we THEN if(n = 2, 'late_count', 'expiry')
                WHEN {fires_on_timer} AND opened + {delay_micros} < we THEN 'delay'
                WHEN n >= {count} AND NOT ({fires_on_timer}) THEN 'count'
                ELSE 'close' END AS fire_reason,
            CASE fire_reason WHEN 'delay' THEN opened + {delay_micros} WHEN 'close' THEN we
                WHEN 'expiry' THEN we + {lateness * SECOND} ELSE latest END AS fired,
            (sum(n) OVER so_far)::BIGINT AS running_n,
            (sum(total) OVER so_far)::BIGINT AS running_total
        FROM (
            SELECT {group_keys}, pane_index, opened, max(t) AS latest, count(*) AS n,
                sum(v)::BIGINT AS total
            FROM numbered JOIN replay USING (g, i) GROUP BY ALL)
        WINDOW so_far AS (PARTITION BY {group_keys} ORDER BY pane_index))"""


PANE_COLUMNS = (
    f"{bounds('ws', 'we')}, pane_index, fire_reason, make_timestamp(fired) AS fire_ts"
)
COUNT_AND_PROFIT = "count(*) AS n_rows, sum(profit)::BIGINT AS profit"


def where(rows: str, condition: str) -> str:
    return f"(SELECT * FROM {rows} WHERE {condition})"


def drop_nulls(rows: str, *columns: str) -> str:
    """Return SQL that drops rows with a null in any of `columns`."""
    return where(rows, " AND ".join(f"{column} IS NOT NULL" for column in columns))


def are_distinct_ids(left_id: str, right_id: str) -> str:
    return f"{left_id} <> '' AND {right_id} <> '' AND {left_id} <> {right_id}"


DECODED_LINE = f"regexp_replace(try(decode(value)), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_integer(field_index: int) -> str:
    text = f"f[{field_index + 1}]"
    return rf"if(regexp_full_match({text}, '[ \t]*[+-]?[0-9]+[ \t]*'), try({text}::BIGINT), NULL)"


def _parse_lines(
    lines: str, columns: str, min_fields: int, integer_columns: str
) -> str:
    return f"""(
        SELECT *, CASE WHEN value IS NULL THEN 'no_value' WHEN f IS NULL THEN 'bad_utf8'
            WHEN len(f) < {min_fields} THEN 'too_few_fields'
            WHEN list_count([{integer_columns}]) < 3 THEN 'bad_integer' END AS reject_reason
        FROM (SELECT *, {columns} FROM (SELECT *, string_split({DECODED_LINE}, ',') AS f FROM {lines})))"""


def parse_sale_lines(lines: str) -> str:
    """Return SQL that adds the parsed sale fields and `reject_reason` to `lines`."""
    columns = f"""
        f[1] AS store_id, f[2] AS store_location, f[3] AS product_id, f[4] AS product_category,
        {_parse_integer(4)} AS pieces_sold, {_parse_integer(5)} AS buy_rate, {_parse_integer(6)} AS sell_price,
        if({_parse_integer(7)} BETWEEN 0 AND 4294967295, {_parse_integer(7)}, NULL) * {SECOND} AS e,
        try(pieces_sold * (sell_price - buy_rate)) AS profit"""
    return _parse_lines(lines, columns, 8, "pieces_sold, buy_rate, sell_price")


def parse_battle_lines(lines: str) -> str:
    """Return SQL that adds the parsed battle fields, `points` and `reject_reason` to `lines`."""
    columns = f"""
        f[1] AS game_id, f[2] AS player_id, f[3] AS player_name, f[4] AS team_id,
        f[5] AS team_name, f[6] AS weapon, {_parse_integer(6)} AS winner_rank, f[8] AS winner_map,
        f[9] AS loser_id, f[10] AS loser_name, f[11] AS loser_team_id, f[12] AS loser_team_name,
        f[13] AS loser_weapon, {_parse_integer(13)} AS loser_rank, f[15] AS loser_map,
        {_parse_integer(15)} AS battle_time, {POINTS} AS points"""
    return _parse_lines(lines, columns, 16, "winner_rank, loser_rank, battle_time")


def split_file_lines(files: str, skip: int) -> str:
    """Return SQL for each line's `file_name`, `line_number` and `value`, past the first `skip`."""
    return rf"""(
        SELECT file_name, line_number, text::BLOB AS value FROM (
            SELECT file_name, len(pieces) AS n, unnest(pieces) AS text,
                generate_subscripts(pieces, 1) AS line_number
            FROM (
                SELECT *, string_split_regex(content::VARCHAR, '(\\x0D)?\\x0A') AS pieces
                FROM {files}))
        WHERE line_number > {skip} AND (line_number < n OR text <> ''))"""


def _with_arrival_micros(table: str) -> str:
    return f"(SELECT *, epoch_us(arrival_ts) AS t FROM {table})"


SALE_LINES = parse_sale_lines(_with_arrival_micros("store_messages"))
LIVE_SALES = where(SALE_LINES, "reject_reason IS NULL")
CITY_SALES = where(LIVE_SALES, IN_CITIES)
ARCHIVED_SALES = f"""(
    SELECT *, epoch_us(event_ts) AS e, pieces_sold * (sell_price - buy_rate) AS profit
    FROM {_with_arrival_micros("store_history")})"""

BATTLE_LINES = parse_battle_lines(_with_arrival_micros("battle_messages"))
LIVE_WINS = where(BATTLE_LINES, "len(f) >= 5")
LIVE_BATTLES = where(BATTLE_LINES, "reject_reason IS NULL")
SCORED_BATTLES = where(LIVE_BATTLES, "battle_time >= 10")
ARCHIVED_BATTLES = _with_arrival_micros("battle_history")
BATTLE_KEY = "game_id, player_id, player_name, team_id, team_name, weapon"
