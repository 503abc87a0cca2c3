import random
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, pandas_udf, split

from panewright.functions.clock import floor_div
from panewright.operators import combiners, joins
from panewright.operators.combiners import Combiner
from panewright.operators.components import connected_components
from panewright.operators.running import (
    earlier_maxima,
    assign_overlapping_slices,
    running_sums,
)
from panewright.operators.sessions import as_fragments, assign_sessions, merge_fragments
from panewright.operators.transforms import filter_map, flat_map
from panewright.operators.windows import Session, Sliding, Tumbling, window_aggregate
from tests.brute_force import split_sessions
from tests.builders import SECOND, at
from tests.support import create_df, in_order, to_sorted_rows

SCHEMA = "key string, arrival_ts timestamp, v bigint"


def windows(spark, window, *seconds):
    df = create_df(spark, [("k", at(second), 1) for second in seconds], SCHEMA)
    return to_sorted_rows(
        window_aggregate(df, ["key"], window, {"n": combiners.count()}).drop("key")
    )


def random_rows(n: int = 400) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 4 + ["cold", None]
    return [
        (rng.choice(keys), at(rng.randrange(800) / 2), rng.randrange(64))
        for _ in range(n)
    ]


def test_window_end_is_exclusive(spark):
    assert windows(spark, Tumbling(20), 19.999999, 20) == [
        (at(0), at(20), 1),
        (at(20), at(40), 1),
    ]


def test_row_is_assigned_to_every_overlapping_window(spark):
    assert windows(spark, Sliding(30, 10), 30) == [
        (at(s), at(s + 30), 1) for s in (10, 20, 30)
    ]


def test_inactivity_equal_to_gap_starts_new_session(spark):
    sessions = windows(spark, Session(3), 0, 3, 5.999999)
    assert sessions == [(at(0), at(3), 1), (at(3), at(8.999999), 2)]


@pytest.mark.parametrize("gap", [1, 3, 20])
def test_session_aggregates_match_brute_force(spark, gap):
    rows, expected = random_rows(), []
    for key in {row[0] for row in rows}:
        for session in split_sessions([row[1:] for row in rows if row[0] == key], gap):
            timestamps, values = zip(*session)
            bounds = timestamps[0], timestamps[-1] + gap * SECOND
            expected.append(
                (key, *bounds, len(values), sum(values) / len(values), min(values))
            )
    measures = {
        "n": combiners.count(),
        "mean": combiners.mean("v"),
        "low": combiners.least("v"),
    }
    sessions_df = window_aggregate(
        create_df(spark, rows, SCHEMA), ["key"], Session(gap), measures
    )
    assert to_sorted_rows(sessions_df) == in_order(expected)


def test_merge_fragments_handles_nested_intervals(spark):
    intervals = [(0, 100), (10, 11), (50, 51), (102, 102), (105, 106)]
    rows = [("k", at(start), at(end)) for start, end in intervals]
    fragments_df = create_df(
        spark, rows, "key string, first_ts timestamp, last_ts timestamp"
    )
    merged_df = merge_fragments(fragments_df, ["key"], 3, {})
    assert to_sorted_rows(merged_df) == [("k", at(0), at(102)), ("k", at(105), at(106))]


def test_assign_sessions_covers_all_rows_including_null_keys(spark):
    rows = random_rows()
    expected = [
        (key, value, session[0][0], session[-1][0], len(session))
        for key in {row[0] for row in rows}
        for session in split_sessions([row[1:] for row in rows if row[0] == key], 3)
        for _, value in session
    ]
    fragments_df = as_fragments(create_df(spark, rows, SCHEMA))
    sessionized_df = assign_sessions(fragments_df, ["key"], 3, {"n": combiners.count()})
    assert to_sorted_rows(sessionized_df) == in_order(expected)


def test_running_aggregates_carry_across_buckets(spark):
    rng = random.Random(5)
    values = [rng.randint(-50, 50) + i for i in range(100)]
    rows = [(key, i, v) for key in ("a", None) for i, v in enumerate(values)]
    df = create_df(spark, rows, "key string, i bigint, v bigint")
    bucket = floor_div(col("i"), 7)
    for operator, expected in (
        (running_sums, list(accumulate(values))),
        (earlier_maxima, [None, *accumulate(values[:-1], max)]),
    ):
        result_df = operator(df, ["key"], ["i"], bucket, {"so_far": col("v")})
        assert to_sorted_rows(result_df) == in_order(
            (*row, expected[row[1]]) for row in rows
        )


@pytest.mark.parametrize("reach", [7, -7])
def test_overlapping_slices_include_required_context_rows(spark, reach):
    df = create_df(spark, [("k", at(second), second) for second in range(120)], SCHEMA)
    sliced_rows = to_sorted_rows(
        assign_overlapping_slices(df, reach).select("slice", "v", "is_context")
    )
    primary_rows = [
        (slice_id, second)
        for slice_id, second, is_context in sliced_rows
        if not is_context
    ]
    assert [second for _, second in primary_rows] == list(range(120))
    required_rows = {
        (slice_id, second + reach)
        for slice_id, second in primary_rows
        if 0 <= second + reach < 120
    }
    assert required_rows <= {row[:2] for row in sliced_rows}


def test_connected_components_handles_chain_star_and_isolated_nodes(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(500, 599))]
    edges += [(700, 700), (701, None), (None, None), *edges[:50]]
    expected = [(node, 0) for node in range(300)] + [
        (node, 500) for node in range(500, 600)
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert to_sorted_rows(components_df) == [*expected, (700, 700), (701, 701)]


def test_lookup_table_is_broadcast_only_within_size_threshold(spark):
    df = create_df(spark, [("a", "b"), ("b", None)], "one string, other string")
    lookup_df = create_df(spark, [("a", 1.0)], "key string, value double")
    estimated_bytes = joins.estimate_lookup_bytes(lookup_df, "key")
    for size in (estimated_bytes, joins.MAX_BROADCAST_BYTES + 1):
        joined_df = joins.join_lookup(
            df, lookup_df, size, {"one": "x", "other": "y"}, default=0.0
        )
        assert to_sorted_rows(joined_df.select("one", "x", "y")) == [
            ("a", 1.0, 0.0),
            ("b", 0.0, 0.0),
        ]
        assert (
            "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
        ) == (size == estimated_bytes)


def test_operators_accept_pandas_udfs_and_custom_combiners(spark):
    @pandas_udf("boolean")
    def is_palindrome(text: pd.Series) -> pd.Series:
        return text == text.str[::-1]

    @pandas_udf("initial string, square bigint")
    def compute_initial_and_square(text: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"initial": text.str[0], "square": number**2})

    df = create_df(
        spark, [("aba", at(0), 1), ("abc", at(1), 4), ("aa", at(2), 2)], SCHEMA
    )
    pairs_df = filter_map(
        df,
        lambda r: is_palindrome(r.key),
        lambda r: compute_initial_and_square(r.key, r.v),
    )
    bit_or_combiner = Combiner(col("value"), bit_or)
    bits_df = window_aggregate(pairs_df, ["key"], Session(3), {"bits": bit_or_combiner})
    digits_df = flat_map(bits_df, lambda r: split(F.bin(r.bits), ""), "place", "digit")
    assert to_sorted_rows(digits_df.select("key", "place", "digit")) == [
        ("a", position, digit) for position, digit in enumerate("101")
    ]
