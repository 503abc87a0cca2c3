import time
from collections.abc import Sequence
from functools import partial

import pytest
from pyspark.sql.functions import max_by

from panewright.plans.game import scores
from panewright.plans.game.battles import SCORE_KEY
from panewright.plans.game.scores_sql import FINAL_SCORES
from panewright.plans.retail.profit_sql import STORE_PROFIT_TUMBLING
from panewright.streaming import wall_clock
from panewright.streaming.options import Mode
from panewright.streaming.wall_clock_panes import WindowState, WallClockTrigger
from tests.builders import SECOND, at, battle, encode_csv_line, odd_tables
from tests.support import (
    Deployment,
    assert_results_equal,
    to_sorted_rows,
    run_sql,
    wait_for,
)

pytestmark = pytest.mark.concurrent

END = 100_000


def test_panes_fire_on_count_delay_and_window_close():
    trigger = WallClockTrigger(count=3, delay=30, grace=1, memory=60)
    state = WindowState()

    def advance_to(
        second: int, pane_totals: Sequence[int] = (), values: Sequence[int] = ()
    ) -> list[tuple]:
        now_ms = second * 1000
        firings = [
            *trigger.add(state, END, [*pane_totals], [*values], now_ms),
            *trigger.wake(state, END, now_ms),
        ]
        return [
            (f.first_index, f.fire_reason, f.rows_before, f.n_rows, f.totals)
            for f in firings
        ]

    assert advance_to(0, values=[1, 2]) == []
    assert advance_to(10, pane_totals=[50], values=[4, 8]) == [
        (0, "count", 0, 3, [7, 50])
    ]
    assert advance_to(39, values=[16]) == []
    assert advance_to(40) == [(2, "delay", 6, 2, [24])]
    assert advance_to(90, values=[5]) == advance_to(100) == []
    assert advance_to(101) == [(3, "close", 8, 1, [5])]
    assert advance_to(10**6, values=[6]) == []
    assert advance_to(10**6 + 1) == [(4, "close", 9, 1, [6])]
    assert [trigger.has_expired(END, END + lag) for lag in (59_999, 60_000)] == [
        False,
        True,
    ]


def test_window_state_is_evicted_by_later_arrivals_not_by_downtime(
    spark, tmp_path, monkeypatch
):
    def make_wins(*seconds: int) -> list[tuple]:
        return [
            (n, at(second), encode_csv_line(battle()))
            for n, second in enumerate(seconds)
        ]

    # Job startup exceeds the state retention (`memory`), so each restart simulates long downtime.
    monkeypatch.setattr(scores, "WallClockTrigger", partial(WallClockTrigger, memory=0))
    job = Deployment(spark, tmp_path, "wall_clock_scores")
    for seconds in ([1] * 5, [2, 2, 500], [3]):
        panes = (
            job.feed("battle_messages", make_wins(*seconds))
            .run()
            .where("scope = 'Team'")
        )
    expected = [(at(0), 0, 5), (at(0), 1, 7), (at(500), 0, 1)]
    assert (
        to_sorted_rows(panes.select("window_start", "pane_index", "wins")) == expected
    )
    assert job.stragglers("window_start") == [at(0)]


def test_profit_panes_sum_to_window_totals_across_restart(spark, tmp_path):
    job = Deployment(spark, tmp_path, "wall_clock_profit")
    rows = odd_tables()["store_messages"]
    job.feed("store_messages", rows[:450]).run(Mode.CATCH_UP)
    job.feed("store_messages", rows[450::2]).feed("store_messages", rows[451::2])
    windows = job.run(files_per_batch=1)
    expected = run_sql(STORE_PROFIT_TUMBLING, job.data).drop_columns("message")
    assert_results_equal(windows.select(expected.column_names), expected)
    counts = to_sorted_rows(windows.select("n_rows", "n_full_panes", "n_short_panes"))
    assert all(
        n_short <= n_rows - 5 * n_full <= 4 * n_short
        for n_rows, n_full, n_short in counts
    )
    assert len(job.messages()) == sum(n_full + n_short for _, n_full, n_short in counts)
    assert all(message.endswith(", 'Store Profit')") for message in job.messages())


def test_last_pane_contains_window_total_across_runs(spark, tmp_path):
    job = Deployment(spark, tmp_path, "wall_clock_scores")
    rows = odd_tables()["battle_messages"]
    start_ts = time.time() * SECOND
    job.feed("battle_messages", rows[:450]).run()
    panes = job.feed("battle_messages", rows[450:]).run()
    windows = panes.groupBy(*SCORE_KEY, "window_start", "window_end")
    totals = windows.agg(max_by("wins", "pane_index").alias("wins"))
    assert_results_equal(totals, run_sql(FINAL_SCORES, job.data))
    fire_timestamps = to_sorted_rows(panes.select("fire_ts"))
    assert (
        start_ts < fire_timestamps[0][0] < fire_timestamps[-1][0] < time.time() * SECOND
    )


@pytest.mark.alone
def test_pane_fires_while_source_is_idle(spark, tmp_path):
    job = Deployment(spark, tmp_path, "wall_clock_scores", delay=2)
    start_ts = int(time.time()) * SECOND
    job.feed(
        "battle_messages", [(1, start_ts + 200 * SECOND, encode_csv_line(battle()))]
    )
    with job.live():
        wait_for(job.messages)
    panes = to_sorted_rows(
        job.table("results/batch-*").select("scope", "fire_reason", "wins", "fire_ts")
    )
    assert [pane[:3] for pane in panes] == [
        ("Player", "delay", 1),
        ("Team", "delay", 1),
    ]
    assert all(pane[3] >= start_ts + 2 * SECOND for pane in panes)


def test_backlog_scales_state_partitions_above_session_default(
    spark, tmp_path, monkeypatch
):
    job = Deployment(spark, tmp_path, "wall_clock_scores")
    job.feed("battle_messages", odd_tables()["battle_messages"])
    input_bytes = sum(
        path.stat().st_size for path in job.data.rglob("*") if path.is_file()
    )
    monkeypatch.setattr(
        wall_clock, "FEED_BYTES_PER_PARTITION", input_bytes // 7 + 1, raising=False
    )
    windows = job.run().groupBy(*SCORE_KEY, "window_start", "window_end")
    assert len(list(job.output.glob("checkpoints/results/state/0/[0-9]*"))) == 7
    totals = windows.agg(max_by("wins", "pane_index").alias("wins"))
    assert_results_equal(totals, run_sql(FINAL_SCORES, job.data))
