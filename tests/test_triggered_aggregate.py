"""Tests for triggered user-defined aggregates: data read in drain mode and behavior on restart."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.classic.dataframe import DataFrame

from panewright.operators.combiners import Combiner
from panewright.plans.custom.own_code_sql import TRIGGERED_AGGREGATE
from panewright.storage import SharedPath, cached
from panewright.streaming.carry import BatchStateStore
from panewright.streaming.job import Job, has_open_windows
from panewright.streaming.options import Mode
from panewright.streaming.sinks import Publisher
from tests.builders import at, odd_tables
from tests.support import Deployment, assert_results_equal, to_sorted_rows, run_sql

pytestmark = pytest.mark.concurrent

NAME = "triggered_aggregate"
SALES = "store_history"


def sales(*seconds: float, store: str | None = "S1") -> list[tuple]:
    return [
        (round(t * 10), at(t), store, "Pune", "P1", "Toys", 1, 2, 3, at(0))
        for t in seconds
    ]


def test_initial_drain_scans_no_rows_outside_streaming_query(
    spark, tmp_path, monkeypatch
):
    scan_row_counts = []
    original_collect = DataFrame.collect

    def spy_collect(df: DataFrame) -> list:
        rows = original_collect(df)
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                scan_row_counts.append(leaf.longMetric("numOutputRows").value())
        return rows

    monkeypatch.setattr(DataFrame, "collect", spy_collect)
    job = Deployment(spark, tmp_path, NAME)
    job.feed(SALES, sales(*range(1000))).run()
    assert scan_row_counts == [0]
    assert len(list(job.output.glob("checkpoints/results/commits/[0-9]"))) == 1
    assert not has_open_windows(SharedPath(spark, str(job.output)))


@pytest.mark.parametrize("mode", [Mode.BATCH, Mode.DRAIN])
def test_single_batch_run_caches_only_required_columns(
    spark, tmp_path, monkeypatch, mode
):
    cached_columns = []

    def spy_cached(df: DataFrame):
        cached_columns.extend(name for name in df.columns if not name.startswith("_"))
        return cached(df)

    monkeypatch.setattr("panewright.streaming.job.cached", spy_cached)
    Deployment(spark, tmp_path, NAME).feed(SALES, sales(1)).run(mode)
    assert cached_columns == [
        "seq",
        "arrival_ts",
        "store_id",
        "pieces_sold",
        "buy_rate",
        "sell_price",
    ]


@pytest.mark.parametrize(
    "aggregate, expected",
    [
        ("max(PRODUCT_ID)", "P1"),
        ("max_by(product_category, event_ts)", "Toys"),
        ("max(struct(*).store_location)", "Pune"),
        ("max(window(event_ts, '1 minute').end)", at(60)),
        ("max(window_end)", at(20)),
    ],
)
def test_aggregate_can_reference_any_column(spark, tmp_path, aggregate, expected):
    measures = {"found": Combiner(lit(1), F.max, start=lambda _: expr(aggregate))}
    job = Deployment(spark, tmp_path, NAME, aggregate=lambda: measures)
    assert (
        to_sorted_rows(job.feed(SALES, sales(1)).run().select("found"))
        == [(expected,)] * 2
    )


def test_initial_drain_handles_nulls_and_duplicates(spark, tmp_path):
    job = Deployment(spark, tmp_path, NAME).feed(SALES, odd_tables()[SALES])
    expected = run_sql(TRIGGERED_AGGREGATE, job.data)
    assert_results_equal(job.run(), expected)
    assert_results_equal(job.run(), expected)


@pytest.mark.parametrize("kept", [[1], []])
def test_drain_closes_window_of_last_row_even_if_filtered_out(spark, tmp_path, kept):
    job = Deployment(spark, tmp_path, NAME, pane_modes=["discarding"])
    job.feed(SALES, sales(*kept) + sales(50, store=None)).run()
    results = job.feed(SALES, sales(59, 60)).run()
    assert to_sorted_rows(results.select("fire_ts")) == [
        (at(t + 10),) for t in (*kept, 60)
    ]
    assert job.stragglers() == [at(59)]
    assert job.stragglers("product_id") == ["P1"]


def test_drain_with_large_max_disorder_does_not_close_windows_of_later_runs(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, NAME)
    job.feed(SALES, sales(1)).run(max_disorder=1000)
    job.feed(SALES, sales(20)).run(Mode.CATCH_UP)
    assert_results_equal(
        job.feed(SALES, sales(21)).run(), run_sql(TRIGGERED_AGGREGATE, job.data)
    )


@pytest.mark.parametrize(
    "owner, method", [(BatchStateStore, "save"), (Publisher, "write")]
)
def test_failure_in_initial_drain_causes_no_data_loss(
    spark, tmp_path, monkeypatch, owner, method
):
    def simulate_failure(*_) -> None:
        raise OSError("the machine is lost")

    job = Deployment(spark, tmp_path, NAME).feed(SALES, sales(1, 19))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, method, simulate_failure)
        job.run()
    assert_results_equal(
        job.feed(SALES, sales(21)).run(), run_sql(TRIGGERED_AGGREGATE, job.data)
    )


def test_drains_source_that_grows_beyond_one_batch_at_startup(
    spark, tmp_path, monkeypatch
):
    job = Deployment(spark, tmp_path, NAME).feed(SALES, sales(1))
    original_start = Job._start
    pending_files = [sales(*range(100, 5000))]

    def append_input_and_start(self: Job, name: str):
        if pending_files:
            job.feed(SALES, pending_files.pop())
        return original_start(self, name)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr("panewright.streaming.job.BATCH_BYTES_PER_CORE", 10_000)
    monkeypatch.setattr(Job, "_start", append_input_and_start)
    assert_results_equal(job.run(), run_sql(TRIGGERED_AGGREGATE, job.data))
