import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, unix_seconds

from panewright.functions import clock, lines, messages, scoring
from tests.builders import SECOND
from tests.support import create_df


def evaluate(spark, column, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in create_df(spark, rows, schema).select(column).collect()]


def assert_evaluates_to(spark, column, schema, expected: dict):
    assert dict(zip(expected, evaluate(spark, column, schema, expected))) == expected


def test_whitespace_matches_python_isspace():
    assert list(lines.WHITE_SPACE) == [
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    ]


def test_clean_line_trims_whitespace_and_rejects_invalid_utf8(spark):
    # The invalid byte sequences are synthetic.
    expected = {
        f"{lines.WHITE_SPACE}a, b{lines.WHITE_SPACE}".encode(): "a, b",
        b"\xef\xbb\xbfa\x00": "\N{BYTE ORDER MARK}a\x00",
        b"\r\n": "",
        b"a\xff": None,
        b"\xed\xa0\x80": None,
        b"\xc0\xaf": None,
        None: None,
    }
    assert_evaluates_to(spark, lines.clean_line(col("v")), "v binary", expected)


def test_parse_integer_accepts_only_ascii_int64_values(spark):
    valid = {" 8\t": 8, "+8": 8, "-007": -7, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = [
        "",
        "-",
        "8.0",
        "8.",
        "1e3",
        "1_0",
        "8 8",
        "\n8",
        "8\n",
        "8L",
        "٨",
        str(2**63),
    ]
    assert_evaluates_to(
        spark, lines.parse_integer(col("v")), "v string", valid | dict.fromkeys(invalid)
    )


def test_format_result_matches_python_tuple_repr(spark):
    keys = ["SH-1", "", "it's", 'a "b"', "both ' and \"", "back\\slash'", "é𝒮%s"]
    rows = [(key, -35, "Store Profit") for key in keys]
    formatted = messages.format_result("key", "number", "label")
    assert evaluate(
        spark, formatted, "key string, number bigint, label string", rows
    ) == list(map(repr, rows))


def test_mean_points_are_formatted_as_shortest_round_trip_decimal(spark):
    rows = [
        ("k", total / n) for n in range(1, 60) for total in range(2 * n, 10 * n + 1)
    ]
    formatted = messages.format_result("key", "mean")
    assert evaluate(spark, formatted, "key string, mean double", rows) == list(
        map(repr, rows)
    )


def test_join_fields_writes_nulls_as_empty_fields(spark):
    joined = messages.join_fields("a", "b", "c")
    assert_evaluates_to(
        spark, joined, "a string, b string, c string", {(None, "x", None): ",x,"}
    )


def test_floor_time_aligns_to_window_start_before_and_after_epoch(spark):
    window_start = unix_seconds(clock.floor_time("t", 20))
    assert_evaluates_to(
        spark,
        window_start,
        "t timestamp",
        {-1: -20, 0: 0, 20 * SECOND - 1: 0, 20 * SECOND: 20},
    )


def test_dates_and_formatted_timestamps_use_utc_regardless_of_session_timezone(spark):
    # This time falls in the session time zone's DST gap (02:00 to 03:00).
    since_epoch = datetime(2025, 3, 9, 2, 30, tzinfo=UTC) - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    micros = since_epoch // timedelta(microseconds=1)
    expected_strings = {
        micros: "2025-03-09 02:30:00",
        micros + 1200: "2025-03-09 02:30:00.001200",
    }
    assert_evaluates_to(
        spark,
        clock.format_utc_timestamp("t"),
        "t timestamp",
        expected_strings | {-1: "1969-12-31 23:59:59.999999"},
    )
    expected_dates = {micros: date(2025, 3, 9), -1: date(1969, 12, 31)}
    assert_evaluates_to(spark, clock.to_utc_date("t"), "t timestamp", expected_dates)


def test_weapon_points_depend_on_signed_rank_difference(spark):
    expected = {(1, 8): 1, (4, 1): 1, (5, 1): 2, (7, 1): 2, (8, 1): 3, (None, 1): None}
    overflow_cases = {(2**63 - 1, -5): 3, (-(2**63), 5): 1}
    assert_evaluates_to(
        spark,
        scoring.weapon_points(),
        "winner_rank bigint, loser_rank bigint",
        expected | overflow_cases,
    )


def test_time_points_decrease_with_battle_duration(spark):
    expected = {
        -1: None,
        9: None,
        10: 4,
        20: 4,
        21: 3,
        30: 3,
        31: 2,
        40: 2,
        41: 1,
        None: None,
    }
    assert_evaluates_to(spark, scoring.time_points(), "battle_time bigint", expected)


def test_map_bonus_requires_different_locations(spark):
    expected = {("Z1", "Z1"): 0, ("Z1", "z1"): 5, ("Z1", "Z1 "): 5, ("Z1", None): None}
    assert_evaluates_to(
        spark, scoring.map_points(5), "winner_map string, loser_map string", expected
    )


def test_sale_profit_raises_on_int64_overflow(spark):
    schema = "pieces_sold bigint, buy_rate bigint, sell_price bigint"
    with pytest.raises(ArithmeticException):
        evaluate(spark, scoring.sale_profit(), schema, [(2**62, 1, 5)])
