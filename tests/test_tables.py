"""Tests for jobs that maintain tables: serving tables, backfills and file validation."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from panewright.operators import combiners
from panewright.plans.files.validation import (
    FileValidationError,
    summarize_file_validation,
)
from panewright.plans.files.validation_sql import FILE_VALIDATION_GATE
from panewright.session import overriding
from panewright.sources.text_files import FileSet
from panewright.storage import SharedPath
from panewright.streaming.keyed_table import DELETED, KeyedTable
from panewright.streaming.options import Mode
from tests.builders import at, battle, encode_csv_line, odd_tables, sale_line
from tests.support import (
    Deployment,
    assert_results_equal,
    create_df,
    to_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.concurrent

HEADER = b"any,header\r\n"


@pytest.fixture
def counters(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(SharedPath(spark, str(tmp_path)), ["key"], compact_every=2)
    table.create_if_missing(
        create_df(spark, [("a", 1), ("b", 1)], "key string, n bigint")
    )
    return table


def add(spark, table, batch_id, *keys):
    partial_counts = create_df(
        spark, [(key, 10) for key in keys], "key string, n bigint"
    )
    table.accumulate(batch_id, partial_counts, {"n": combiners.count()})


def test_batch_replay_is_idempotent(spark, counters):
    for batch_id in (0, 0, 1, 1, 0):
        add(spark, counters, batch_id, "a", "c")
    assert to_sorted_rows(counters.read()) == [("a", 21), ("b", 1), ("c", 20)]


def test_reads_are_snapshot_isolated_and_old_versions_are_compacted(
    spark, counters, tmp_path
):
    add(spark, counters, 0, "a")
    snapshot_df = counters.read()
    counters.merge(1, lambda df: df.where("key = 'b'").withColumn(DELETED, lit(True)))
    assert to_sorted_rows(snapshot_df) == [("a", 11), ("b", 1)]
    for batch_id in (2, 3, 4):
        add(spark, counters, batch_id, "b")
    assert to_sorted_rows(counters.read()) == [("a", 11), ("b", 30)]
    assert len(list(tmp_path.glob("snapshots/batch=*"))) == 2


def test_compaction_skips_unchanged_partitions_and_lists_superseded_paths(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            SharedPath(spark, str(tmp_path)), ["key"], col("key"), compact_every=2
        )

    first, second = open_table(), open_table()
    first.create_if_missing(
        create_df(spark, [("a", 1), ("b", 1)], "key string, n bigint")
    )
    add(spark, first, 0, "a", "b")
    partition_b_files = set(tmp_path.glob("*/*/section=b/*"))
    for batch_id in range(1, 6):
        add(spark, second, batch_id, "a")
    assert set(tmp_path.glob("*/*/section=b/*")) == partition_b_files
    assert len(list(tmp_path.glob("snapshots/*/section=a"))) == 3
    assert (
        to_sorted_rows(first.read())
        == to_sorted_rows(second.read())
        == [("a", 61), ("b", 11)]
    )
    active_paths = set(map(str, tmp_path.glob("*/*/section=*"))) - set(
        second.superseded()
    )
    assert sorted(path[-11:] for path in active_paths) == [
        "0/section=b",
        "1/section=b",
        "6/section=a",
    ]


def test_roster_history_splits_version_on_late_battle_and_ignores_duplicates(
    spark, tmp_path
):
    def make_battle_row(second: int, team: str) -> tuple:
        return second, at(second), battle(team=team, loser="")

    job = Deployment(spark, tmp_path, "player_roster_history")
    job.feed(
        "battle_history",
        [
            (*row[:2], *row[2])
            for row in (make_battle_row(0, "T1"), make_battle_row(70, "T1"))
        ],
    )
    for batch in (
        [make_battle_row(990, "T1"), make_battle_row(999, "T2")],
        [make_battle_row(70, "T2"), make_battle_row(990, "T1")],
    ):
        history = job.feed(
            "battle_messages", [(*row[:2], encode_csv_line(row[2])) for row in batch]
        ).run()
    assert to_sorted_rows(history.drop("player_id", "player_name")) == [
        (0, "T1", at(0), at(70), 2),
        (1, "T2", at(70), at(990), 1),
        (2, "T1", at(990), at(999), 1),
        (3, "T2", at(999), None, 1),
    ]


def test_ledger_decodes_any_id_and_quarantines_malformed_messages(spark, tmp_path):
    # The malformed messages are synthetic test data.
    valid = [
        """("O'Hara", -3, 'A')""",
        r"""('\\\'", 1)', 4, 'A')""",
        *["('', 5, 'B')"] * 2,
    ]
    malformed = [None, "('S1', 5)", f"('S1', {2**63}, 'A')", "('S1', 5, 'A')\n"]
    job = Deployment(spark, tmp_path, "profit_subscriber_ledger")
    job.feed("profit_messages", list(zip(valid + malformed)))
    ledger = job.run(
        sources={"profit_messages": str(job.data / "profit_messages.parquet")}
    )
    assert to_sorted_rows(ledger) == [
        ("A", "O'Hara", 1, -3, -3, -3),
        ("A", "\\'\", 1)", 1, 4, 4, 4),
        ("B", "", 2, 10, 5, 5),
    ]
    assert {row.value for row in job.table("undecoded/batch-*").collect()} == set(
        malformed
    )


def test_saved_forecast_model_is_reused_by_later_runs(spark, tmp_path):
    def run_forecast(run_name: str, historical_profit: int) -> list[tuple]:
        job = Deployment(
            spark,
            tmp_path / run_name,
            "store_profit_forecast",
            model_path=f"{tmp_path}/m",
        )
        job.feed(
            "store_history",
            [(1, at(0), "S1", "Pune", "P", "T", 1, 0, historical_profit, None)],
        )
        job.feed("store_messages", [(2, at(200), sale_line())])
        return to_sorted_rows(job.run(Mode.BATCH).select("forecast"))

    assert run_forecast("first", 7) == run_forecast("second", 1000) == [(7.0,)]


def test_late_sale_merges_two_stored_sessions(spark, tmp_path):
    job = Deployment(spark, tmp_path, "product_session_merge")
    history = [
        (t, at(t), "S1", "Mumbai", "P1", "Toys", 1, 0, 10, at(t)) for t in (0, 4, 7)
    ]
    job.feed("store_history", history).feed(
        "store_messages", [(9, at(900), sale_line(sold_at=2))]
    )
    assert to_sorted_rows(job.run()) == [
        ("P1", at(0), at(7), 3, 1, 21),
        ("P1", at(7), at(10), 1, 0, 10),
    ]


def test_sessions_merge_across_midnight_without_reading_other_partitions(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, "product_session_merge")
    times = {"P1": (596, 600), "P2": (599,), "long ago": (-500_000,)}
    history = [
        (0, at(0), "S1", "Mumbai", p, "T", 1, 0, 10, at(t))
        for p in times
        for t in times[p]
    ]
    job.feed("store_history", history).feed("store_messages", []).run()
    # Corrupt this file during the merge so the job fails unless its partition is pruned.
    (pruned_file,) = job.output.glob("table/snapshots/*/section=2025-03-09/part-*")
    original_bytes = pruned_file.read_bytes()
    pruned_file.write_bytes(b"unreadable")
    messages = [
        (t, at(900), sale_line(product=p, sold_at=t))
        for p, t in (("P1", 598), ("P2", 601))
    ]
    job.feed("store_messages", messages).run()
    pruned_file.write_bytes(original_bytes)
    assert to_sorted_rows(job.run().select("product_id", "window_start", "n_rows")) == [
        ("P1", at(596), 3),
        ("P2", at(599), 2),
        ("long ago", at(-500_000), 1),
    ]


def test_second_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    job = Deployment(spark, tmp_path, "file_profit_backfill")

    def run_backfill(folder: str, *lines: bytes):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "till.csv").write_bytes(b"".join([HEADER, *lines]))
        results = job.run(Mode.BATCH, sources={"store_files": str(tmp_path / folder)})
        return to_sorted_rows(
            results.where("result_key = 'S1'").select("window_start", "profit")
        )

    assert run_backfill("first", sale_line(), sale_line(sold_at=600)) == [
        (at(0), 1),
        (at(600), 1),
    ]
    assert run_backfill("second", sale_line(profit=5, sold_at=620)) == [
        (at(0), 1),
        (at(620), 5),
    ]


def test_scan_reads_each_new_file_exactly_once(spark, tmp_path):
    folders = {name: tmp_path / name for name in ("store_files", "battle_files")}
    job = Deployment(spark, tmp_path, "text_scan")
    for name in ("one", "two"):
        for folder in folders.values():
            folder.mkdir(exist_ok=True)
            (folder / name).write_bytes(b"first\nsecond")
        lines = job.run(
            sources={table: str(folder) for table, folder in folders.items()}
        )
    assert to_sorted_rows(lines.groupBy("feed", "line").count()) == [
        ("battle", b"first", 2),
        ("battle", b"second", 2),
        ("store", b"second", 2),
    ]


def test_strict_backfill_fails_on_malformed_line(spark, tmp_path):
    job = Deployment(spark, tmp_path, "file_battle_scores").feed(
        "battle_files", [("f", b"a,b\n")]
    )
    with pytest.raises(SparkRuntimeException, match="too_few_fields"):
        job.run(Mode.BATCH, strict=True)


@pytest.mark.parametrize("strict", [False, True])
def test_validation_loads_no_rows_from_rejected_file(spark, tmp_path, strict):
    # The malformed lines are synthetic test data.
    accepted_content = HEADER + sale_line(profit=3) + b"S2,Pune,P1,Toys,many\n"
    rejected_content = HEADER + sale_line(profit=50) + b"S1,Mumbai,P1,Toys,many\n"
    job = Deployment(spark, tmp_path, "file_validation_gate")
    job.feed("store_files", [("sound", accepted_content), ("broken", rejected_content)])
    if strict:
        with pytest.raises(FileValidationError):
            job.run(Mode.BATCH, strict=True)
        assert not (job.output / "sales").exists()
    else:
        job.run(Mode.BATCH)
        assert to_sorted_rows(job.table("sales").select("file_name", "profit")) == [
            ("sound", 3)
        ]
    assert to_sorted_rows(job.table("quarantine")) == [("broken", 0, rejected_content)]


def test_validation_results_are_independent_of_file_splits(spark, odd_dir, tmp_path):
    for name, content in odd_tables()["store_files"]:
        (tmp_path / name).write_bytes(content)
    blocks = FileSet("files", split_bytes=30, list_empty=True).read(
        spark, str(tmp_path)
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert_results_equal(
            summarize_file_validation(blocks), run_sql(FILE_VALIDATION_GATE, odd_dir)
        )
