"""Tests for rows behind the watermark, rows too late to process, and input after a drain."""

import pytest

from panewright import cli
from panewright.streaming.options import Mode
from tests.builders import at, battle, encode_csv_line, sale_line
from tests.support import (
    Deployment,
    assert_results_equal,
    expected_sql,
    to_sorted_rows,
    run_sql,
    wait_for,
)

# Job name -> (arrival times for the first run, late arrival time). The late row is behind the
# watermark but does not affect any result published by the first run.
TRAILING_CASES = {
    "profit_delay_trigger": ([1, 17], 12),
    "profit_early_late_trigger": ([1, 17], 13),
    "profit_composite_trigger": ([1, 17], 14.5),
    "triggered_aggregate": ([1, 17], 11),
    "emit_once_after_delay": ([39], 1),
    "emit_early": ([1, 39], 11),
    "emit_on_count": ([1, 2, 3, 4, 5, 7, 39], 5),
    "emit_count_or_delay": ([1, 18, 39], 12),
    "emit_count_and_delay": ([2, 3, 4, 5, 39], 1),
    "sliding_early_panes": ([1, 39], 11),
    "emit_late": ([1, 30, 100], 25),
    "late_profit_corrections": ([1, 30, 31, 100], 32),
    "player_team_scores": ([50], 25),
    "all_time_team_wins": ([0, 500], 30),
    "session_early_panes": ([1, 2, 3, 4, 5, 50], 25),
    "suppress_resends": ([0, 34, 50], 25),
    "game_summaries": ([0, 250, 500, 750], 25),
    "revenge_battles": ([50], 25),
    "store_silence_alerts": ([50], 25),
    "battle_win_model": ([50], 25),
}

# Same structure, but the late row belongs to a result that has already been published.
STRAGGLER_CASES = {
    "store_profit_tumbling": ([1, 40], 19),
    "store_profit_sliding": ([1, 60], 9),
    "weapon_session_score": ([1, 500], 2),
    "profit_composite_trigger": ([1, 500], 2),
    "emit_early": ([1, 39], 10.9),
    "emit_on_count": ([1, 2, 3, 4, 5, 39], 4.9),
    "all_time_team_wins": ([0, 500], 29),
    "session_early_panes": ([0, 60], 29),
    "game_summaries": ([0, 330], 299),
    "revenge_battles": ([0, 60], 25),
}


def feed(job: Deployment, arrivals: list[float]) -> Deployment:
    """Append a sale and a battle for each arrival time, given in seconds.

    Winner and loser are swapped at odd or fractional seconds, except for jobs that are
    given the same battle every time.
    """
    prefixes = [(round(10 * arrival), at(arrival)) for arrival in arrivals]
    battle_lines = [
        encode_csv_line(battle(*("BA" if arrival % 2 else "AB")))
        for arrival in arrivals
    ]
    if job.name in ("session_early_panes", "suppress_resends", "weapon_session_score"):
        battle_lines = [encode_csv_line(battle())] * len(arrivals)
    job.feed(
        "store_messages",
        [(*prefix, sale_line(profit=prefix[0])) for prefix in prefixes],
    )
    job.feed(
        "store_history",
        [(*p, "S1", "Pune", "P1", "Toys", 1, 1, p[0], at(0)) for p in prefixes],
    )
    job.feed("battle_history", [])
    return job.feed(
        "battle_messages",
        [(*prefix, line) for prefix, line in zip(prefixes, battle_lines)],
    )


@pytest.mark.parametrize("name", TRAILING_CASES)
def test_late_row_is_accepted_if_published_results_are_unaffected(
    spark, side_by_side, name
):
    def check(name, tmp_dir):
        initial_arrivals, late_arrival = TRAILING_CASES[name]
        job = Deployment(spark, tmp_dir, name)
        feed(job, initial_arrivals).run(Mode.CATCH_UP)
        result_df = feed(job, [late_arrival, initial_arrivals[-1], 2000]).run()
        assert job.stragglers() == []
        if expected_sql(name):
            assert_results_equal(result_df, run_sql(expected_sql(name), job.data))
        else:
            assert to_sorted_rows(result_df.select("seq")) == [
                (250,),
                (500,),
                (20_000,),
            ]

    side_by_side(check, name)


@pytest.mark.parametrize("name", STRAGGLER_CASES)
def test_too_late_row_is_quarantined_and_job_continues(spark, side_by_side, name):
    def check(name, tmp_dir):
        initial_arrivals, late_arrival = STRAGGLER_CASES[name]
        job, baseline_job = (
            Deployment(spark, tmp_dir / subdir, name) for subdir in ("with", "without")
        )
        feed(job, initial_arrivals).run(Mode.CATCH_UP)
        result_df = feed(job, [late_arrival, 2000]).run()
        assert job.stragglers() == [at(late_arrival)]
        assert_results_equal(
            result_df,
            run_sql(
                expected_sql(name), feed(baseline_job, [*initial_arrivals, 2000]).data
            ),
        )

    side_by_side(check, name)


@pytest.mark.parametrize(
    "name",
    ["all_time_team_wins", "product_and_store_profit", "profit_composite_trigger"],
)
def test_drained_job_resumes_at_next_window(spark, side_by_side, name):
    def check(name, tmp_dir):
        job = Deployment(spark, tmp_dir, name)
        assert_results_equal(
            feed(job, [1, 2]).run(), run_sql(expected_sql(name), job.data)
        )
        next_arrivals = [31, 33] if name == "all_time_team_wins" else [20, 21]
        assert_results_equal(
            feed(job, next_arrivals).run(), run_sql(expected_sql(name), job.data)
        )

    side_by_side(check, name)


def test_drain_closes_windows_after_earlier_drain_with_longer_watermark_delay(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, "store_profit_tumbling")
    feed(job, [1]).run(max_disorder=1000)
    feed(job, [21]).run()
    assert job.messages() == ["('S1', 10)", "('S1', 210)"]


def test_store_idle_at_drain_triggers_alert_once_watermark_advances(spark, tmp_path):
    job = Deployment(spark, tmp_path, "store_silence_alerts", silence=2)
    assert feed(job, [1]).run().isEmpty()
    with job.live(heartbeat=True, max_disorder=1):
        wait_for(lambda: any(job.output.glob("results/batch-*")))
    assert to_sorted_rows(job.run()) == [("S1", at(1), at(3))]


def test_restart_publishes_new_sessions_once_and_retains_quarantined_rows(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, "weapon_session_score")
    for arrivals, expected_sessions in (([1], 1), ([0, 5000], 2), ([], 2)):
        feed(job, arrivals)
        messages_df = cli.weapon_score_cluster_job(
            spark, str(job.data), str(job.output)
        )
        assert messages_df.count() == expected_sessions
    assert job.stragglers() == [at(0)]
