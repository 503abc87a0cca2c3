"""Check jobs against their reference SQL, in batch mode and as streams with restarts."""

import pytest

from panewright.operators.reducers import Reducer
from panewright.plans.catalog import JOBS
from panewright.streaming.options import DEFAULT_WATERMARK_DELAY, Mode, RunOptions
from tests.builders import odd_tables, write_table
from tests.support import (
    Deployment,
    assert_results_equal,
    data_dir,
    default_options,
    expected_sql,
    run_sql,
)

EXACT_JOBS = [name for name in JOBS if expected_sql(name)]
ALSO_STREAMABLE = ("custom_map_filter", "custom_combiner", "flat_map_fields")
STREAMING_JOBS = [
    name
    for name in EXACT_JOBS
    if name in ALSO_STREAMABLE
    or getattr(default_options(name), "mode", None) == Mode.DRAIN
]
ARCHIVE_BOOTSTRAPPED_JOBS = (
    "adaptive_lateness",
    "player_roster_history",
    "player_totals_upsert",
    "product_session_merge",
    "store_profit_upsert",
)


def batch_check(spark, source_dir):
    def check(name, tmp_dir):
        expected = run_sql(expected_sql(name), source_dir)
        assert len(expected) > 0
        batch_kwargs = {
            "options": RunOptions(str(tmp_dir), Mode.BATCH, second_sink=None)
        }
        result_df = JOBS[name](
            spark, str(source_dir), **(batch_kwargs if default_options(name) else {})
        )
        assert_results_equal(result_df, expected)

    return check


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_batch_matches_sql_on_shared_tables(spark, side_by_side, name):
    side_by_side(batch_check(spark, data_dir("sf0.01")), name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_batch_matches_sql_on_edge_cases(spark, odd_dir, side_by_side, name):
    side_by_side(batch_check(spark, odd_dir), name)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_sql_on_edge_cases_across_two_restarts(
    spark, odd_dir, side_by_side, name
):
    def check(name, tmp_dir):
        job = Deployment(spark, tmp_dir, name)

        def append_slice(start: float, stop: float) -> Deployment:
            for table, rows in odd_tables().items():
                if name in ARCHIVE_BOOTSTRAPPED_JOBS and table.endswith("_history"):
                    job.feed(table, [] if start else rows)
                else:
                    job.feed(
                        table, rows[int(start * len(rows)) : int(stop * len(rows))]
                    )
            return job

        append_slice(0, 0.45).run(Mode.CATCH_UP, max_disorder=DEFAULT_WATERMARK_DELAY)
        partial_df = append_slice(0.45, 0.8).run(
            Mode.CATCH_UP, max_disorder=DEFAULT_WATERMARK_DELAY
        )
        assert not partial_df.isEmpty(), "nothing came out before the end"
        assert_results_equal(
            append_slice(0.8, 1).run(Mode.DRAIN), run_sql(expected_sql(name), odd_dir)
        )
        assert job.stragglers() == []

    side_by_side(check, name)


@pytest.mark.parametrize("mode", [Mode.BATCH, Mode.DRAIN])
def test_python_reducer_matches_native_spark_version(spark, odd_dir, tmp_path, mode):
    max_by_magnitude = Reducer(
        lambda values: max(values, key=lambda value: (abs(value), value))
    )
    job = Deployment(spark, tmp_path, "custom_combiner", aggregate=max_by_magnitude)
    for part in range(3):
        job.feed("store_history", odd_tables()["store_history"][part::3])
    assert_results_equal(
        job.run(mode), run_sql(expected_sql("custom_combiner"), odd_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, side_by_side, name):
    def check(name, tmp_dir):
        for table in odd_tables():
            write_table(tmp_dir, table, [])
        result_df = JOBS[name](spark, str(tmp_dir))
        if name in EXACT_JOBS:
            assert_results_equal(result_df, run_sql(expected_sql(name), tmp_dir))
        else:
            assert result_df.isEmpty()

    side_by_side(check, name)
