"""Tests for streaming job guarantees: emission timing, output routing and failure recovery."""

import logging
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panewright.operators.triggers import Trigger
from panewright.operators.windows import Tumbling
from panewright.plans.feeds.ingest import clean_messages
from panewright.plans.feeds.relays import relay
from panewright.sources.tables import STORE_MESSAGES
from panewright.streaming.incremental import emit_panes
from panewright.streaming.job import Job
from panewright.streaming.options import Mode, RunOptions
from panewright.streaming.sinks import BatchFolder
from tests.builders import (
    SECOND,
    at,
    battle,
    encode_csv_line,
    odd_tables,
    sale_line,
    write_table,
)
from tests.support import (
    Deployment,
    assert_results_equal,
    expected_sql,
    to_sorted_rows,
    run_sql,
    wait_for,
)

pytestmark = pytest.mark.concurrent

WINDOWED = "store_profit_tumbling"
TRIGGERED = "profit_composite_trigger"


def sales(*seconds, **fields):
    return [(round(t * 10), at(t), sale_line(**fields)) for t in seconds]


def typed_sale(seq, arrival_sec, event_sec, profit=1):
    return seq, at(arrival_sec), "S1", "Pune", "P1", "Toys", 1, 0, profit, at(event_sec)


def count_state_rows(job, table):
    latest_batch_dir = max((job.output / "checkpoints" / "carry").glob("batch-*"))
    return pq.read_table(latest_batch_dir / table).num_rows


def test_window_is_published_once_after_closing(spark, tmp_path):
    job = Deployment(spark, tmp_path, WINDOWED)
    assert job.feed("store_messages", sales(1, 39.9)).run(Mode.CATCH_UP).isEmpty()
    job.feed("store_messages", sales(19.95, 40, profit=-4)).run(Mode.CATCH_UP)
    assert job.messages() == ["('S1', -3)"]
    job.run()
    job.run()
    assert job.messages() == ["('S1', -3)", "('S1', -4)", "('S1', 1)"]


def test_early_pane_is_emitted_once_before_window_closes(spark, tmp_path):
    job = Deployment(spark, tmp_path, "profit_delay_trigger")
    job.feed("store_messages", sales(1, 2, 13.5)).run(Mode.CATCH_UP)
    early_messages = ["('P1', 2, 'Product Profit')", "('S1', 2, 'Store Profit')"]
    assert job.messages() == early_messages
    job.feed("store_messages", sales(14, 15)).run()
    assert job.messages() == sorted([*early_messages, "('P1', 3, 'Product Profit')"])


@pytest.mark.parametrize("name", ["profit_early_late_trigger", TRIGGERED])
def test_panes_fire_early_with_default_options(spark, tmp_path, name):
    job = Deployment(spark, tmp_path, name).feed("store_messages", sales(1, 2, 13.5))
    job.run(Mode.CATCH_UP)
    assert "('S1', 2, 'Store Profit')" in job.messages()


def test_event_time_windows_fire_late_pane_every_two_rows(spark, tmp_path):
    job = Deployment(
        spark, tmp_path, "profit_early_late_trigger", time_col="event_ts", lateness=60
    )
    job.feed("store_messages", sales(1, 30, 50)).run(Mode.CATCH_UP)
    results = job.feed("store_messages", sales(62, 80)).run()
    assert to_sorted_rows(
        results.select("result_key", "pane_index", "fire_reason", "n_rows")
    ) == [
        ("P1", 0, "close", 4),
        ("S1", 0, "delay", 1),
        ("S1", 1, "late_count", 2),
        ("S1", 2, "expiry", 1),
    ]


def test_score_is_published_as_key_wins_and_timestamp_messages(spark, tmp_path):
    job = Deployment(spark, tmp_path, "player_team_scores")
    job.feed("battle_messages", [(1, at(0.25), encode_csv_line(battle()))] * 2).run()
    timestamp = "2025-03-14 23:50:30.250000"
    assert job.messages() == [
        "2",
        "2",
        timestamp,
        timestamp,
        "Player ,A,Ann",
        "Team ,T1,Moths",
    ]


def test_alerts_only_on_inactive_store(spark, tmp_path):
    job = Deployment(spark, tmp_path, "store_silence_alerts")
    job.feed("store_messages", sales(0, store="quiet") + sales(50, 100)).run(
        Mode.CATCH_UP
    )
    alerts = job.feed("store_messages", sales(150)).run(Mode.CATCH_UP)
    assert (
        to_sorted_rows(alerts)
        == to_sorted_rows(job.run())
        == [("quiet", at(0), at(120))]
    )


def test_expired_window_is_evicted_from_state(spark, tmp_path):
    job = Deployment(spark, tmp_path, "emit_late")
    job.feed("store_history", [typed_sale(i, i, 0) for i in range(100)]).run(
        Mode.CATCH_UP
    )
    assert (
        count_state_rows(job, "last_panes"),
        count_state_rows(job, "unreported"),
    ) == (1, 22)
    job.feed("store_history", [typed_sale(200, 161, 161)]).run(Mode.CATCH_UP)
    assert (
        count_state_rows(job, "last_panes"),
        count_state_rows(job, "unreported"),
    ) == (0, 1)


def test_state_size_is_constant_across_batches_of_one_window(spark, tmp_path):
    job = Deployment(spark, tmp_path, "player_team_scores")
    state_sizes = []
    for batch_id in range(20):
        seqs = range(120 * batch_id, 120 * batch_id + 120)
        job.feed(
            "battle_messages",
            [(n, at(n / 25), encode_csv_line(battle())) for n in seqs],
        )
        latest_file = max(job.data.rglob("*.parquet/*"), key=os.path.getmtime)
        os.utime(latest_file, (batch_id, batch_id))

    def record_state_size(_):
        state_sizes.append(
            (count_state_rows(job, "last_panes"), count_state_rows(job, "unreported"))
        )

    job.run(
        Mode.CATCH_UP, files_per_batch=1, max_disorder=1, second_sink=record_state_size
    )
    assert state_sizes == [(2, 2 * 60)] * 20
    assert_results_equal(
        job.run(), run_sql(expected_sql("player_team_scores"), job.data)
    )


def test_global_window_stores_aggregates_instead_of_rows(spark, tmp_path):
    job = Deployment(spark, tmp_path, "all_time_team_wins")
    wins = [(i, at(i / 4), encode_csv_line(battle())) for i in range(2000)]
    job.feed("battle_messages", wins).run(Mode.CATCH_UP, max_disorder=1)
    assert (
        count_state_rows(job, "last_panes"),
        count_state_rows(job, "unreported"),
    ) == (1, 2000 % 60)


def test_operators_in_same_step_have_isolated_state(spark, tmp_path):
    def step(df, state):
        short_df, long_df = (
            emit_panes(df, state, [], Tumbling(n), Trigger()) for n in (10, 100)
        )
        return short_df.unionByName(long_df).select(
            "window_start", "window_end", "n_rows"
        )

    for mode, seconds in ((Mode.CATCH_UP, (1, 45)), (Mode.DRAIN, (46,))):
        write_table(tmp_path, "store_messages", sales(*seconds))
        job = Job(spark, str(tmp_path), RunOptions(str(tmp_path / "output"), mode))
        results = job.publish_steps(
            job.read(STORE_MESSAGES), step, Tumbling(100).closing()
        )
    assert to_sorted_rows(results) == [
        (at(0), at(10), 1),
        (at(0), at(100), 3),
        (at(40), at(50), 2),
    ]


def test_ingest_partitions_by_utc_day_and_quarantines_raw_bytes(spark, tmp_path):
    # The corrupted message is synthetic test data.
    job = Deployment(spark, tmp_path, "parse_sales")
    job.feed("store_messages", [*sales(599, 600), (7, at(5), b" \xff\r\n")]).run()
    partitions = sorted(
        path.name for path in (job.output / "accepted").glob("*/arrival_day=*")
    )
    assert partitions == ["arrival_day=2025-03-14", "arrival_day=2025-03-15"]
    assert job.table("accepted").where("arrival_day = '2025-03-15'").count() == 1
    assert to_sorted_rows(job.table("quarantine/batch-*")) == [
        (7, at(5), b" \xff\r\n", "bad_utf8")
    ]


@pytest.mark.parametrize("name", [WINDOWED, TRIGGERED, "parse_sales"])
@pytest.mark.alone
def test_strict_job_fails_on_malformed_line_and_resumes_in_non_strict_mode(
    spark, tmp_path, name
):
    job = Deployment(spark, tmp_path, name)
    job.feed("store_messages", [*sales(1), (2, at(2), b"S1,Mumbai,P1")])
    with pytest.raises(StreamingQueryException, match="too_few_fields"):
        job.run(strict=True)
    assert not spark.streams.active
    assert_results_equal(job.run(), run_sql(expected_sql(name), job.data))


@pytest.mark.parametrize("name", [WINDOWED, TRIGGERED])
def test_failure_between_sinks_causes_no_data_loss_or_duplicates(spark, tmp_path, name):
    def failing_sink(_):
        raise OSError("the second sink is down")

    job = Deployment(spark, tmp_path, name)
    received = []
    job.feed("store_messages", odd_tables()["store_messages"])
    with pytest.raises(StreamingQueryException, match="second sink is down"):
        job.run(Mode.CATCH_UP, second_sink=failing_sink, max_disorder=300)
    results = job.run(
        second_sink=lambda df: received.extend(row.value for row in df.collect())
    )
    assert_results_equal(results, run_sql(expected_sql(name), job.data))
    assert sorted(received) == job.messages()
    assert len(received) == results.count()


@pytest.mark.parametrize("name", [TRIGGERED, "store_profit_upsert"])
def test_uncommitted_batch_is_not_visible(spark, tmp_path, monkeypatch, name):
    def fail_before_commit(folder, batch_id, df):
        with folder.writing(batch_id) as staging:
            df.write.parquet(staging.path.uri)
            raise OSError("the machine is lost")

    job = Deployment(spark, tmp_path, name)
    messages = odd_tables()["store_messages"]
    job.feed("store_history", odd_tables()["store_history"])
    job.feed("store_messages", messages[:500]).run(Mode.CATCH_UP, max_disorder=20)
    job.feed("store_messages", messages[500:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchFolder, "write", fail_before_commit)
        job.run(Mode.CATCH_UP)
    assert_results_equal(job.run(), run_sql(expected_sql(name), job.data))


@pytest.mark.parametrize("name", ["product_and_store_profit", TRIGGERED])
def test_out_of_order_files_can_be_read_one_per_batch(spark, tmp_path, name):
    job = Deployment(spark, tmp_path, name)
    for part in range(3):
        job.feed("store_messages", odd_tables()["store_messages"][part::3])
    assert_results_equal(
        job.run(files_per_batch=1), run_sql(expected_sql(name), job.data)
    )
    assert (
        len(list((job.output / "checkpoints" / "results" / "commits").glob("[0-9]")))
        >= 4
    )
    assert len(list(job.output.glob("checkpoints/carry/batch-*"))) <= 2


def test_pre_epoch_arrivals_are_late_in_windowed_stream_but_not_in_batch(
    spark, tmp_path
):
    stream, batch = (
        Deployment(spark, tmp_path / name, WINDOWED) for name in ("stream", "batch")
    )
    rows = [(1, -30 * SECOND, sale_line())]
    assert stream.feed("store_messages", rows).run().isEmpty()
    assert stream.stragglers() == [-30 * SECOND]
    results = batch.feed("store_messages", rows).run(Mode.BATCH)
    assert to_sorted_rows(results.select("window_start", "profit")) == [
        (-40 * SECOND, 1)
    ]


def test_relay_output_can_be_source_for_downstream_job(spark, tmp_path):
    upstream = Deployment(spark, tmp_path, "relay").feed(
        "store_messages", sales(1, 1, 2)
    )
    upstream.run()
    options = RunOptions(sources={"store_messages": str(upstream.output / "messages")})
    assert to_sorted_rows(relay(spark, "unused", options)) == sales(1, 1, 2)


def test_published_messages_can_be_consumed_by_another_job(spark, tmp_path):
    upstream = Deployment(spark, tmp_path, WINDOWED).feed("store_messages", sales(1))
    upstream.run()
    options = RunOptions(sources={"store_messages": str(upstream.output / "messages")})
    assert to_sorted_rows(clean_messages(spark, "unused", options).select("line")) == [
        ("('S1', 1)",)
    ]


def test_accepts_streaming_dataframe_as_source(spark, tmp_path):
    job = Deployment(spark, tmp_path, WINDOWED)
    job.feed("store_messages", sales(1)).feed("store_messages", sales(2))
    stream_df = STORE_MESSAGES.read_stream(
        spark, STORE_MESSAGES.path(str(job.data)), files_per_batch=1
    )
    job.run(sources={"store_messages": stream_df})
    assert job.messages() == ["('S1', 2)"]


@pytest.mark.parametrize("name", [WINDOWED, TRIGGERED])
@pytest.mark.alone
def test_rate_limited_job_closes_windows_while_source_is_idle(spark, tmp_path, name):
    job = Deployment(spark, tmp_path, name)
    job.feed("store_messages", sales(17)).feed("store_messages", sales(18))
    options = {} if name == TRIGGERED else {"heartbeat": True, "max_disorder": 1}
    with job.live(files_per_batch=1, **options):
        wait_for(lambda: len(job.messages()) == (2 if name == TRIGGERED else 1))
    results = job.feed("store_messages", sales(60)).run()
    assert_results_equal(results, run_sql(expected_sql(name), job.data))


@pytest.mark.parametrize(
    "name, table",
    [
        ("product_and_store_profit", "store_messages"),
        ("parse_sales", "store_messages"),
        ("parse_game", "battle_messages"),
    ],
)
def test_source_is_read_once_for_two_outputs(spark, tmp_path, caplog, name, table):
    with caplog.at_level(logging.INFO, "panewright"):
        Deployment(spark, tmp_path, name).feed(table, odd_tables()[table]).run(
            Mode.CATCH_UP
        )
    assert re.findall(r"read (\d+) rows", caplog.text) == [
        str(len(odd_tables()[table]))
    ]


def test_large_backlog_is_read_in_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("panewright.streaming.job.BATCH_BYTES_PER_CORE", 1)
    job = Deployment(spark, tmp_path, WINDOWED)
    job.feed("store_messages", sales(500)).feed("store_messages", sales(1)).run()
    assert job.messages() == ["('S1', 1)"] * 2
    assert len(list(job.output.glob("checkpoints/results/sources/0/[0-9]"))) == 2


@pytest.mark.alone
def test_job_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    Deployment(spark, tmp_path, WINDOWED).feed("store_messages", sales(1)).run()
    assert dict(spark.conf.getAll) == original_conf


@pytest.mark.parametrize(
    "modes", [("batch", "batch"), ("batch", "drain"), ("catch-up", "batch")]
)
def test_batch_run_cannot_share_output_path_with_another_run(spark, tmp_path, modes):
    job = Deployment(spark, tmp_path, "row_profit").feed("store_messages", sales(1))
    first_mode, second_mode = map(Mode, modes)
    job.run(first_mode)
    with pytest.raises(FileExistsError):
        job.run(second_mode)


@pytest.mark.parametrize(
    "options", [{"mode": "fast"}, {"max_disorder": 0}, {"heartbeat": True}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        RunOptions(**options)
