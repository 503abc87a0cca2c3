"""Tests that query plans and partitioning scale to a large cluster with hot keys."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros, when

from panewright.operators import combiners, skew
from panewright.operators.open_ended_panes import OpenEndedPanes
from panewright.operators.panes import pane_aggregate
from panewright.operators.sessions import build_session_fragments
from panewright.operators.triggers import Trigger
from panewright.operators.windows import Session, Sliding, Tumbling, window_aggregate
from panewright.plans.catalog import JOBS
from panewright.plans.retail.serving import compute_session_changes
from panewright.session import overriding
from panewright.sources import records
from panewright.sources.tables import STORE_MESSAGES
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import emit_panes
from panewright.streaming.options import Mode
from tests.builders import START, odd_tables
from tests.support import (
    Deployment,
    assert_results_equal,
    default_options,
    expected_sql,
    run_sql,
)

REPORT_JOBS = [
    name for name in JOBS if not default_options(name) and expected_sql(name)
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hot_key_df(spark, n_rows: int, step_us: int):
    arrival_ts = timestamp_micros(START + col("id") * step_us).alias("arrival_ts")
    return spark.range(n_rows).select(
        lit("hot").alias("key"), arrival_ts, col("id").alias("seq")
    )


def materialized_hot_key_df(spark, n_rows: int, step_us: int):
    """Return a checkpointed `hot_key_df` so the optimizer cannot constant-fold the key."""
    return hot_key_df(spark, n_rows, step_us).localCheckpoint()


def max_task_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    Auto-broadcast joins and partition coalescing are disabled to mimic the plan for a large input.
    """
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(df.sparkSession, spark_conf):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Simulate two cores and lower the rows per task so a few hundred rows count as a large input."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50, raising=False)


def max_shuffle_partitions(df, key: str) -> int:
    """Return the largest partition count among the shuffles on `key`."""
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*?(\d+)\)", get_executed_plan(df)
            ),
        )
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, odd_dir, name):
    plan = get_executed_plan(JOBS[name](spark, str(odd_dir)))
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|FlatMapGroups|collect_", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("panewright.plans.retail.reports.cut_lineage", lambda df: df)
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            JOBS["session_window_attribution"](spark, str(odd_dir))
        )
    assert "In(store_location, [Bangalore,Mumbai])" in plan
    assert "product_category" not in plan and "event_ts" not in plan


def test_line_is_split_once_despite_downstream_filters(spark, odd_dir):
    sales_df = records.sales(STORE_MESSAGES.load(spark, str(odd_dir)), ["Mumbai"])
    assert (
        get_executed_plan(sales_df.where("profit > 0 AND product_id <> ''")).count(
            "split("
        )
        == 1
    )


def test_hot_key_windows_are_distributed_with_one_shuffle(spark):
    panes_df = pane_aggregate(
        hot_key_df(spark, 20_000, 100_000), ["key"], Tumbling(20), Trigger(5, 10)
    )
    assert get_executed_plan(panes_df).count("Exchange") == 1
    assert max_task_share(panes_df) < 0.5


def test_single_skewed_window_is_distributed_across_partitions(spark):
    df = hot_key_df(spark, 20_000, 1_000)
    panes_df = pane_aggregate(df, ["key"], Tumbling(20), Trigger(5, 10), crowded=True)
    assert max_task_share(panes_df) < 0.5


@pytest.mark.parametrize("ending", [{"gap": 30}, {"delay": 30}])
def test_open_ended_window_is_distributed_across_partitions(spark, ending):
    numbered_df = OpenEndedPanes(["key"], 60, **ending).number(
        hot_key_df(spark, 20_000, 200_000)
    )
    assert max_task_share(numbered_df.where("running_rows > 0")) < 0.5


def test_salted_group_totals_distribute_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 100)
    df = hot_key_df(spark, 20_000, 1)
    with_totals_df = skew.with_group_totals(
        df, ["key"], {"n": combiners.count()}, salt_by="seq"
    )
    assert max_task_share(with_totals_df.where("n = 20000")) < 0.5


def test_skew_detection_requires_absolute_and_relative_size_thresholds(
    spark, monkeypatch
):
    df = spark.range(30_000)
    skewed_keys = [when(col("id") % 3 > 0, col("id"))]
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    assert not skew.has_crowded_group(df, skewed_keys)
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 100)
    assert skew.has_crowded_group(df, skewed_keys)
    assert not skew.has_crowded_group(df, [col("id") % 20])
    assert not skew.has_crowded_group(df.limit(0), ["id"])


@pytest.mark.parametrize(
    "name, table",
    [("emit_late", "store_history"), ("all_time_team_wins", "battle_messages")],
)
def test_stream_can_switch_to_skew_handling_between_batches(
    spark, tmp_path, monkeypatch, name, table
):
    job = Deployment(spark, tmp_path, name)
    rows = odd_tables()[table]
    job.feed(table, rows[:500]).run(Mode.CATCH_UP)
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 0)
    monkeypatch.setattr(skew, "has_crowded_group", lambda df, group_cols: True)
    assert_results_equal(
        job.feed(table, rows[500:]).run(), run_sql(expected_sql(name), job.data)
    )


def test_gap_sweep_scales_partitions_and_avoids_per_session_aggregation(
    spark, odd_dir, small_tasks
):
    sweep_df = JOBS["session_gap_sweep"](spark, str(odd_dir))
    assert max_shuffle_partitions(sweep_df, "product_id") > 10
    assert not re.search(
        r"keys=\[product_id#\d+, gap_seconds", get_executed_plan(sweep_df)
    )
    assert_results_equal(sweep_df, run_sql(expected_sql("session_gap_sweep"), odd_dir))


def test_session_merge_partitions_scale_with_input_size(spark, odd_dir, small_tasks):
    sales_df = spark.read.parquet(str(odd_dir / "store_history.parquet"))
    measures = dict.fromkeys(["n_rows", "n_live", "profit"], combiners.count())
    stored_df = window_aggregate(sales_df, ["product_id"], Session(3), measures)
    assert max_shuffle_partitions(stored_df, "product_id") > 10
    live_df = hot_key_df(spark, 20_000, 5_000_000).withColumnRenamed(
        "key", "product_id"
    )
    changes_df = compute_session_changes(
        stored_df, build_session_fragments(live_df, ["product_id"], 3, measures)
    )
    assert max_shuffle_partitions(changes_df, "product_id") > 400
    merged_df = JOBS["product_session_merge"](spark, str(odd_dir))
    assert_results_equal(
        merged_df, run_sql(expected_sql("product_session_merge"), odd_dir)
    )


def test_pane_partitions_scale_with_row_and_window_counts(spark, small_tasks):
    df = materialized_hot_key_df(spark, 300, 1_000_000)
    window = Sliding(30, 10)
    with BatchState(n_rows=300) as state:
        panes_df = emit_panes(df, state, ["key"], window, Trigger(5, 10))
        assert max_shuffle_partitions(panes_df, "key") == 18
        assert_results_equal(
            panes_df, pane_aggregate(df, ["key"], window, Trigger(5, 10))
        )


def test_running_measures_assign_and_shuffle_panes_only_once(spark):
    measures = {"mean": combiners.mean("seq"), "low": combiners.least("seq")}
    df = materialized_hot_key_df(spark, 500, 1_000)
    panes_df = pane_aggregate(df, ["key"], Tumbling(20), Trigger(5, 10), measures)
    assert get_executed_plan(panes_df).count("MapInArrow") == 1
    assert get_executed_plan(panes_df).count("Exchange") <= 5
    actual = sorted(
        panes_df.select("pane_index", "mean", "running_mean", "running_low").collect()
    )
    assert actual == [(n, 5 * n + 2, (5 * n + 4) / 2, 0) for n in range(100)]


@pytest.mark.parametrize(
    "trigger, shuffles", [(Trigger(5, 10), 2), (Trigger(5), 1)], ids=str
)
def test_pane_measures_use_single_scan_and_no_join(spark, trigger, shuffles):
    df = (
        hot_key_df(spark, 500, 1_000)
        .withColumn("note", lit("unused"))
        .localCheckpoint()
    )
    panes_df = pane_aggregate(
        df, ["key"], Tumbling(20), trigger, {"mean": combiners.mean("seq")}
    )
    plan = get_executed_plan(panes_df)
    assert [plan.count(operator) for operator in ("Scan", "Exchange", "Join")] == [
        1,
        shuffles,
        0,
    ]
    assert plan.count("note#") == 1
