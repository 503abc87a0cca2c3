"""Test data builders. All rows, including the corrupted lines, are synthetic."""

import math
import random
import uuid
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panewright.sources import tables, text_files

SECOND = 1_000_000

# Ten minutes before a UTC midnight.
START = 1_741_996_200 * SECOND

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TABLES = {
    table.name: table
    for module in (tables, text_files)
    for table in vars(module).values()
    if isinstance(table, tables.Table)
}


def at(seconds: float) -> int:
    """Return the time `seconds` after `START`, in epoch microseconds."""
    return START + round(seconds * SECOND)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema, with timestamps given as microseconds."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def write_table(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Atomically append `rows` to a table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table(rows, _TABLES[table_name].schema), staging_path)
    staging_path.rename(table_dir / staging_path.name.removeprefix("_"))


def sale_line(store="S1", profit=1, product="P1", city="Mumbai", sold_at=0) -> bytes:
    return f"{store},{city},{product},Toys,1,10,{10 + profit},{at(sold_at) // SECOND}\r\n".encode()


def battle(
    winner="A", loser="B", team="T1", loser_team="T2", game="G1", seconds=15
) -> tuple:
    """Build a 16-field battle record. With the default duration it scores 5 points."""
    winner_fields = (winner, "Ann", team, "Moths", "Bow", 5, "Z1")
    return (
        game,
        *winner_fields,
        loser,
        "Bo",
        loser_team,
        "Owls",
        "Axe",
        5,
        "Z1",
        seconds,
    )


def encode_csv_line(fields: tuple) -> bytes:
    return ",".join("" if field is None else str(field) for field in fields).encode()


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Build small, dense tables with nulls, ties, exact gaps, duplicates, hot keys and bad records.

    Feed rows are roughly in arrival order; none is more than 15 seconds out of order.
    """
    rng = random.Random(7)

    def generate_sale_line(arrival: int) -> bytes | None:
        *fields, sold_at = _sale(rng, arrival)
        return _corrupt_line(
            rng, (*fields, None if sold_at is None else sold_at // SECOND), 4
        )

    def generate_battle_line(_: int) -> bytes | None:
        return _corrupt_line(rng, _battle(rng), 15)

    return {
        "store_history": _generate_feed(rng, lambda arrival: _sale(rng, arrival)),
        "battle_history": _generate_feed(rng, lambda _: _battle(rng)),
        "store_messages": _generate_feed(
            rng, lambda arrival: (generate_sale_line(arrival),)
        ),
        "battle_messages": _generate_feed(
            rng, lambda arrival: (generate_battle_line(arrival),)
        ),
        "store_files": _generate_files(rng, generate_sale_line),
        "battle_files": _generate_files(rng, generate_battle_line),
        "events": [_generate_event(rng, index) for index in range(200)],
        "shared_topic": [
            (
                n % 3,
                n // 3,
                at(n),
                rng.choice([generate_sale_line, generate_battle_line])(at(n)),
            )
            for n in range(200)
        ],
    }


def _generate_feed(rng: random.Random, generate_payload) -> list[tuple]:
    rows, arrival = [], START
    for position, seq in enumerate(rng.sample(range(0, 100_000, 2), 900)):
        if 300 <= position < 550:
            arrival += rng.choice([0, 1, 200_000])
        elif rng.random() < 0.012:
            arrival += rng.choice([10, 30, 120, 300]) * SECOND
        else:
            arrival += rng.choice([0, 0, 1, 2, 3]) * SECOND + -arrival % SECOND
        row = (seq, arrival, *generate_payload(arrival))
        rows += [row] * rng.choices([1, 2, 7], [95, 4, 1])[0]
        if rng.random() < 0.04:
            rows.append((seq + 1, arrival + rng.choice([0, 4, 10]) * SECOND, *row[2:]))
    return sorted(rows, key=lambda row: row[1] + rng.uniform(0, 15) * SECOND)


def _inject_nulls(rng: random.Random, *fields) -> tuple:
    return tuple(None if rng.random() < 0.01 else field for field in fields)


def _sale(rng: random.Random, arrival: int) -> tuple:
    edge_case_names = ["s1", "", "O'Hara", "a\"b'c\\", "Éa", "𝒮", "ﬁ"]
    store = rng.choice(["S1"] * 5 + ["Loses"] * 3 + edge_case_names)
    delay_weights = {
        0: 20,
        3: 3,
        20: 3,
        119: 1,
        123: 1,
        140: 1,
        4000: 1,
        -45: 2,
        10**9: 1,
    }
    (delay,) = rng.choices(list(delay_weights), weights=delay_weights.values())
    return _inject_nulls(
        rng,
        store,
        rng.choice(
            ["Mumbai"] * 5 + ["Bangalore"] * 4 + ["Pune", "mumbai", " Mumbai", ""]
        ),
        rng.choice(["P1"] * 5 + ["P2", "P3", "p1", "", "P4", "𝒫", "ﬂ"]),
        rng.choice(["Toys", "toys", "", "Caf\xe9", "Cafe\u0301"]),
        rng.choices([rng.randint(1, 9), 0, -2, 3_000_000_000], [90, 3, 6, 1])[0],
        90 if store == "Loses" else 20,
        rng.randint(15, 40),
        (arrival // SECOND - delay) * SECOND,
    )


def _battle(rng: random.Random) -> tuple:
    def generate_player_fields() -> tuple:
        player = rng.choice(["U1"] * 4 + ["U2", "U3", "U4", "u1", "", "𝒰", "ﬀ"])
        name = rng.choice(["Ann"] * 12 + ["D'Arcy", 'The "Ox"', "a\\b", ""])
        team = rng.choice(["T1"] * 3 + ["T2", "T2", ""])
        weapon = rng.choice(["Bow"] * 3 + ["Axe", "axe", ""])
        return (
            player,
            name,
            team,
            team.lower(),
            weapon,
            rng.randint(1, 16),
            rng.choice("XYy"),
        )

    seconds = rng.choice([-1, 9, 10, 20, 21, 30, 31, 40, 41, 200])
    return _inject_nulls(
        rng,
        rng.choice(["G1"] * 4 + ["G2", "G3", ""]),
        *generate_player_fields(),
        *generate_player_fields(),
        seconds,
    )


def _corrupt_line(
    rng: random.Random, fields: tuple, numeric_index: int
) -> bytes | None:
    line = encode_csv_line(fields)
    if rng.random() < 0.9:
        return line + b"\r\n"
    edge_case_number = rng.choice(
        ["8.0", "", " 12\t", "+011", "1_0", "9" * 19, "\v12", "١٢"]
    )
    return rng.choice(
        [
            None,
            b"",
            line[: rng.randrange(len(line))],
            line + b"\xff",
            line + b",extra,fields",
            line.replace(b",", b";"),
            "\u3000\x1c".encode() + line + "\xa0\n".encode(),
            "\ufeff".encode() + line,
            *[
                encode_csv_line(
                    (
                        *fields[:numeric_index],
                        edge_case_number,
                        *fields[numeric_index + 1 :],
                    )
                )
            ]
            * 3,
        ]
    )


def _generate_files(rng: random.Random, generate_line) -> list[tuple]:
    def generate_content(n_lines: int) -> bytes:
        lines = (
            generate_line(at(rng.randrange(560, 640))) or b"" for _ in range(n_lines)
        )
        return b"".join(
            text if text.endswith(b"\n") else text + b"\n" for text in lines
        )

    contents = [generate_content(n) for n in (1, 2, 3, 4, 5, 6, 150)]
    contents += [
        b"",
        b"\n",
        contents[3],
        generate_content(4)[:-1],
        generate_content(3)[:-2],
        b"\n" + generate_content(3),
    ]
    return [(f"file {index}.csv", text) for index, text in enumerate(contents)]


def _generate_event(rng: random.Random, index: int) -> tuple:
    value = rng.choice(
        [rng.uniform(-5, 50)] * 5 + [None, math.nan, math.inf, -math.inf]
    )
    ts, user = _inject_nulls(rng, at(rng.randrange(90) * 900), rng.randrange(4))
    return index // 2, ts, user, "click", value, "{}"
