import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, batched, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from panewright.operators import combiners
from panewright.operators.combiners import Combiner
from panewright.operators.crowded_panes import PaneAllocator
from panewright.operators.open_ended_panes import OpenEndedPanes
from panewright.operators.panes import accumulating, discarding, pane_aggregate
from panewright.operators.timed_panes import TimedPaneSplitter
from panewright.operators.triggers import Trigger
from panewright.operators.windows import Sliding, Tumbling
from panewright.plans.custom.own_code import most_extreme
from tests.brute_force import replay_window, split_sessions
from tests.builders import SECOND, at
from tests.support import create_df, in_order, to_sorted_rows

pytestmark = pytest.mark.concurrent

SCHEMA = "key string, arrival_ts timestamp, seq bigint, v bigint, event_ts timestamp"
SUM_COLUMNS = ["n_rows", "total", "running_rows", "running_total"]
RESULT_COLUMNS = ["pane_index", "fire_reason", "fire_ts", *SUM_COLUMNS]

TRIGGERS = [
    Trigger(),
    Trigger(late_count=2),
    Trigger(count=1),
    Trigger(count=3, late_count=2),
    Trigger(count=3, once=True),
    Trigger(delay=4),
    Trigger(delay=10, once=True),
    Trigger(delay=10, late_count=3),
    Trigger(count=5, delay=3, late_count=1),
    Trigger(count=4, delay=3, require_both=True, late_count=2),
]


def random_rows(seed: int, n: int = 500, seconds: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(n), n):
        arrival_ts = at(int(seconds * rng.random() ** 2)) + rng.choice([0, 0, 1, -1])
        event_ts = arrival_ts - rng.choice([0, 0, 0, 5, 25, 45, 70, -35]) * SECOND
        key = rng.choice(["hot"] * 6 + ["", "cold", None])
        rows += [(key, arrival_ts, seq, rng.randint(-9, 9), event_ts)] * rng.choice(
            [1] * 9 + [6]
        )
    return rows


def single_window_df(spark, *seconds_and_values):
    rows = [
        ("k", at(t), seq, v, at(0)) for seq, (t, v) in enumerate(seconds_and_values)
    ]
    return create_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("trigger", TRIGGERS, ids=str)
@pytest.mark.parametrize(
    "window, time_col, lateness",
    [(Tumbling(20), "arrival_ts", 0), (Sliding(30, 10), "event_ts", 40)],
    ids=["by arrival", "by event time"],
)
def test_panes_match_brute_force(
    spark, tiny_arrow_batches, trigger, window, time_col, lateness
):
    rows, groups = random_rows(1), defaultdict(list)
    size = window.size * SECOND
    period = window.period * SECOND
    for key, arrival_ts, seq, value, event_ts in rows:
        ts = arrival_ts if time_col == "arrival_ts" else event_ts
        for start in range(ts - ts % period, ts - size, -period):
            groups[key, start, start + size].append((arrival_ts, seq, value))
    expected = [
        (*group_key, *pane)
        for group_key, group_rows in groups.items()
        for pane in replay_window(group_rows, trigger, group_key[-1], lateness)
    ]
    df = create_df(spark, rows, SCHEMA)
    for is_skewed in (False, True):
        panes_df = pane_aggregate(
            df, ["key"], window, trigger, "v", time_col, lateness, is_skewed
        )
        assert to_sorted_rows(panes_df) == in_order(expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 2), st.integers(-15, 29), st.integers(-9, 9))
    ),
    count=st.none() | st.integers(1, 4),
    delay=st.integers(1, 25),
    both=st.booleans(),
    late_count=st.none() | st.integers(1, 3),
    batch_size=st.integers(1, 9),
)
def test_timed_panes_are_independent_of_batch_boundaries(
    rows, count, delay, both, late_count, batch_size
):
    both = both and count is not None
    trigger = Trigger(count, delay, both, late_count)
    window_end = 20 * SECOND
    rows = [(key, t * SECOND, seq, v) for seq, (key, t, v) in enumerate(sorted(rows))]
    table = pa.Table.from_pylist(
        [
            {"key": key, "end_us": window_end, "arrival_us": t, "amount": v}
            for key, t, _, v in rows
        ]
    )
    splitter = TimedPaneSplitter(
        ("key", "end_us"), delay * SECOND, count, both, late_count
    )
    actual = [
        tuple(pane[name] for name in ("key", "pane_index", *SUM_COLUMNS))
        for batch in splitter.summarise(table.to_batches(batch_size))
        for pane in batch.to_pylist()
    ]
    assert actual == [
        (key, pane[0], *pane[3:])
        for key in range(3)
        for pane in replay_window(
            [row[1:] for row in rows if row[0] == key], trigger, window_end, 10
        )
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    seconds=st.lists(st.integers(-5, 25), min_size=12),
    count=st.none() | st.integers(1, 6),
    delay=st.integers(1, 12),
    both=st.booleans(),
    late_count=st.none() | st.integers(1, 3),
    batch_size=st.integers(1, 30),
)
def test_allocated_pane_sizes_match_brute_force(
    seconds, count, delay, both, late_count, batch_size
):
    both = both and count is not None
    window_end = 20 * SECOND
    no_limit = 10**9
    rows = [(t * SECOND, seq, 0) for seq, t in enumerate(sorted(seconds))]
    counts_by_ts = Counter(arrival_ts for arrival_ts, _, _ in rows)
    cumulative_counts = list(accumulate(counts_by_ts.values()))
    allocator = PaneAllocator(
        window_end, count or no_limit, delay * SECOND, both, late_count or no_limit
    )
    allocations = [
        allocation
        for batch in batched(zip(counts_by_ts, cumulative_counts), batch_size)
        for run_length, *allocation in allocator.deal(*zip(*batch))
        for _ in range(run_length)
    ]
    pane_sizes = Counter(
        first_pane + max(math.ceil((row_number - first_pane_end) / rows_per_pane), 0)
        for (preceding_rows, last_row), (
            first_pane,
            first_pane_end,
            rows_per_pane,
        ) in zip(pairwise([0, *cumulative_counts]), allocations, strict=True)
        for row_number in range(preceding_rows + 1, last_row + 1)
    )
    expected_panes = replay_window(
        rows, Trigger(count, delay, both, late_count), window_end, 10
    )
    assert pane_sizes == {pane[0]: pane[3] for pane in expected_panes}


@pytest.mark.parametrize("both", [False, True])
def test_dense_window_is_allocated_in_few_runs(both):
    window_end = 20 * SECOND
    allocator = PaneAllocator(window_end, 5, 10 * SECOND, both, 1)
    run_lengths = [
        length
        for length, *_ in allocator.deal(range(window_end), range(1, window_end + 1))
    ]
    assert sum(run_lengths) == window_end
    assert len(run_lengths) <= 3


def test_discarding_and_accumulating_modes_for_single_window(spark):
    sales_df = single_window_df(
        spark, *zip([1, 2, 3, 5, 6, 8, 18, 19], [1, 2, 3, 4, 5, 60, 700, 8000])
    )
    panes_df = pane_aggregate(
        sales_df, ["key"], Tumbling(20), Trigger(count=5, delay=10), "v"
    )
    columns = ["fire_ts", "fire_reason", "n_rows", "sum"]
    assert to_sorted_rows(discarding(panes_df, "sum").select(columns)) == [
        (at(6), "count", 5, 15),
        (at(18), "delay", 1, 60),
        (at(20), "close", 2, 8700),
    ]
    assert to_sorted_rows(accumulating(panes_df, "sum").select(columns[2:])) == [
        (5, 15),
        (6, 75),
        (8, 8775),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_combiners_over_doubles_match_brute_force(spark, crowded):
    rows = [row for row in random_rows(2) if row[0] == "hot" and row[1] >= at(0)]
    trigger = Trigger(count=70, delay=2)
    doubles_df = create_df(spark, rows, SCHEMA).withColumn("v", col("v") / 4)
    measures = {
        "mean": combiners.mean("v"),
        "extreme": Combiner(col("v"), most_extreme),
    }
    panes_df = pane_aggregate(
        doubles_df, [], Tumbling(200), trigger, measures, crowded=crowded
    )

    def compute_measures(values: list[float]) -> tuple:
        return sum(values) / len(values), max(
            values, key=lambda value: (abs(value), value)
        )

    values = [row[3] / 4 for row in sorted(rows)]
    expected = [
        (
            index,
            *compute_measures(values[end - n_rows : end]),
            *compute_measures(values[:end]),
        )
        for index, _, _, n_rows, _, end, _ in replay_window(
            [r[1:4] for r in rows], trigger, at(200)
        )
    ]
    columns = ["pane_index", "mean", "extreme", "running_mean", "running_extreme"]
    assert to_sorted_rows(panes_df.select(columns)) == expected


@pytest.mark.parametrize("trigger", TRIGGERS, ids=str)
def test_measures_match_brute_force_with_null_keys_and_duplicates(
    spark, tiny_arrow_batches, trigger
):
    rows = random_rows(3)
    groups = defaultdict(list)
    size = 20 * SECOND
    for key, arrival_ts, seq, value, event_ts in rows:
        groups[
            key, event_ts - event_ts % size, event_ts - event_ts % size + size
        ].append((arrival_ts, seq, value))
    expected = [
        (*group_key, *pane)
        for group_key, group_rows in groups.items()
        for pane in replay_window(group_rows, trigger, group_key[-1], 40)
    ]
    df = create_df(spark, rows, SCHEMA).withColumnRenamed("v", "amount")
    measures = {"total": combiners.total("amount")}
    panes_df = pane_aggregate(
        df, ["key"], Tumbling(20), trigger, measures, "event_ts", 40
    )
    actual = to_sorted_rows(
        panes_df.select("key", "window_start", "window_end", *RESULT_COLUMNS)
    )
    assert actual == in_order(expected)


@pytest.mark.parametrize(
    "value",
    [
        "null",
        "nullif(v, 1)",
        "map('v', array(v * 1.5, null))",
        "parse_json(string(v))",
        "collate(concat('a', v), 'UTF8_LCASE')",
        "timestamp_ntz'2025-03-09 02:30:00' + make_dt_interval(int(v))",
        "make_ym_interval(int(v))",
        "make_interval(0, int(v))",
        "struct(v, v)",
    ],
)
def test_measures_support_any_data_type(spark, value):
    df = single_window_df(spark, (1, 1), (15, 2)).withColumn("v", expr(value))
    max_as_string = Combiner(
        df.v, F.max, start=lambda values: F.max(values.cast("string"))
    )
    pane_args = ["key"], Tumbling(20), Trigger(5, 10), {"text": max_as_string}
    expected = to_sorted_rows(df.select(df.v.cast("string")))
    assert to_sorted_rows(pane_aggregate(df, *pane_args).select("text")) == expected
    assert pane_aggregate(df.where("seq < 0"), *pane_args).isEmpty()


def test_sums_double_column(spark):
    doubles_df = single_window_df(spark, (1, 1), (2, 2), (3, 4)).withColumn(
        "v", col("v") / 2
    )
    panes_df = pane_aggregate(doubles_df, ["key"], Tumbling(20), Trigger(count=2), "v")
    assert to_sorted_rows(accumulating(panes_df).select("n_rows", "total")) == [
        (2, 1.5),
        (3, 3.5),
    ]


def test_late_count_trigger_fires_until_window_expires(spark):
    sales_df = single_window_df(spark, (20, 1), (21, 2), (139, 4), (140, 8))
    panes_df = pane_aggregate(
        sales_df, [], Tumbling(20), Trigger(late_count=2), "v", "event_ts", 120
    )
    assert to_sorted_rows(panes_df.select("fire_ts", "fire_reason", "total")) == [
        (at(21), "late_count", 3),
        (at(140), "expiry", 4),
    ]


@pytest.mark.parametrize("trigger", [Trigger(count=5), Trigger(delay=10)], ids=str)
def test_sums_are_exact_within_int64_and_raise_on_overflow(spark, trigger):
    def collect_totals(*sales):
        panes_df = pane_aggregate(
            single_window_df(spark, *sales), ["key"], Tumbling(20), trigger, "v"
        )
        return sorted(row.total for row in panes_df.collect())

    assert collect_totals((0, 2**62), (1, 2**62 - 1), (20, 2**62)) == [2**62, 2**63 - 1]
    with pytest.raises(PySparkException, match="(?i)overflow"):
        collect_totals((0, 2**62), (1, 2**62))


@pytest.mark.parametrize("count, delay", [(1, 5), (2, 1), (5, 3), (5, 30), (60, 30)])
@pytest.mark.parametrize("crowded", [False, True])
def test_global_window_panes_match_brute_force(
    spark, tiny_arrow_batches, count, delay, crowded
):
    rows = random_rows(count, seconds=600)
    expected = [
        (key, *pane)
        for key in {row[0] for row in rows}
        for pane in replay_window(
            [row[1:4] for row in rows if row[0] == key], Trigger(count, delay), math.inf
        )
    ]
    operator = OpenEndedPanes(["key"], count, delay=delay, value="v", crowded=crowded)
    panes_df = operator.aggregate(create_df(spark, rows, SCHEMA))
    assert to_sorted_rows(panes_df.select("key", *RESULT_COLUMNS)) == in_order(expected)


@pytest.mark.parametrize(
    "count, gap, crowded", [(1, 2, False), (5, 3, True), (4, 30, False)]
)
def test_session_panes_match_brute_force(spark, count, gap, crowded):
    rows = random_rows(count, seconds=600)
    expected = [
        (key, session[0][0], *pane)
        for key in {row[0] for row in rows}
        for session in split_sessions([row[1:4] for row in rows if row[0] == key], gap)
        for pane in replay_window(
            session, Trigger(count), session[-1][0] + gap * SECOND
        )
    ]
    operator = OpenEndedPanes(["key"], count, gap=gap, value="v", crowded=crowded)
    panes_df = operator.aggregate(create_df(spark, rows, SCHEMA))
    assert to_sorted_rows(
        panes_df.select("key", "window_start", *RESULT_COLUMNS)
    ) == in_order(expected)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Trigger(count=0),
        lambda: Trigger(count=5, require_both=True),
        lambda: Sliding(10, 30),
        lambda: OpenEndedPanes(["key"], 5),
        lambda: OpenEndedPanes(["key"], 5, gap=3, delay=3),
    ],
)
def test_rejects_invalid_trigger_and_window_configs(build):
    with pytest.raises(ValueError):
        build()
