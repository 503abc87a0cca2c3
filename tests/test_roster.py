"""Tests for player name and team history: query plans, edge cases and late-arriving battles."""

import pytest
from pyspark.sql import DataFrame

from panewright.plans.game.roster import extract_player_observations, versions_of
from panewright.plans.game.roster_sql import PLAYER_ROSTER_HISTORY
from panewright.sources.tables import BATTLE_HISTORY
from panewright.streaming.keyed_table import KeyedTable
from tests.builders import at, battle, encode_csv_line, odd_tables
from tests.support import Deployment, assert_results_equal, to_sorted_rows, run_sql

pytestmark = pytest.mark.concurrent


def archived_battle(seq: int, second: int, **fields) -> tuple:
    return seq, at(second), *battle(**fields)


def live(seq: int, second: int, **fields) -> tuple:
    return seq, at(second), encode_csv_line(battle(**fields))


def count_file_scans(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(i).nodeName() == "LogicalRelation" for i in range(leaves.size())
    )


def test_observations_are_not_reread_after_write_and_are_replayed_once(
    spark, tmp_path, monkeypatch
):
    scan_counts = []
    original_by_section = KeyedTable._by_section

    def record_scan_count(table: KeyedTable, df: DataFrame) -> DataFrame:
        if "version_index" in df.columns:
            scan_counts.append(count_file_scans(df))
        return original_by_section(table, df)

    monkeypatch.setattr(KeyedTable, "_by_section", record_scan_count)
    job = Deployment(spark, tmp_path, "player_roster_history")
    job.feed("battle_history", [archived_battle(1, 10)]).feed(
        "battle_messages", [live(2, 5)]
    ).run()
    assert scan_counts == [0, 2]


def test_deduplication_and_change_detection_share_a_shuffle(spark, odd_dir):
    versions_df = versions_of(
        extract_player_observations(
            BATTLE_HISTORY.load(spark, str(odd_dir)), live=False
        )
    )
    plan = versions_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert "SortAggregate" not in plan


def test_live_deduplication_uses_one_hash_aggregate_per_stage(spark, odd_dir):
    observations_df = extract_player_observations(
        BATTLE_HISTORY.load(spark, str(odd_dir)), live=True
    )
    stages = (
        observations_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange")
    )
    assert [stage.count("HashAggregate") for stage in stages] == [1, 1]


def test_history_matches_sql_for_out_of_order_edge_case_battles(spark, tmp_path):
    job = Deployment(spark, tmp_path, "player_roster_history")
    messages_table = "battle_messages"
    job.feed("battle_history", odd_tables()["battle_history"])
    messages = odd_tables()[messages_table]
    for batch in (messages[600:], [], messages[200:700:2], messages[:600]):
        job.feed(messages_table, batch)
    assert_results_equal(
        job.run(files_per_batch=1), run_sql(PLAYER_ROSTER_HISTORY, job.data)
    )


def test_skips_missing_players_or_teams_and_preserves_tie_order(spark, tmp_path):
    job = Deployment(spark, tmp_path, "player_roster_history")
    incomplete_rows = [
        archived_battle(2, 5, winner=None, loser=""),
        archived_battle(3, 5, team="", loser_team=None),
    ]
    job.feed("battle_history", [archived_battle(1, 0, loser="A")] * 2 + incomplete_rows)
    job.feed(
        "battle_messages",
        [live(1, 0, loser="A")] * 2 + [live(1, 9, winner="", loser="A")],
    )
    assert to_sorted_rows(job.run()) == [
        ("A", 0, "Ann", "T1", at(0), at(0), 1),
        ("A", 1, "Bo", "T2", at(0), at(0), 1),
        ("A", 2, "Ann", "T1", at(0), at(0), 1),
        ("A", 3, "Bo", "T2", at(0), None, 2),
    ]


def test_versions_are_consistent_with_stored_observations_after_crash(
    spark, tmp_path, monkeypatch
):
    def crash(*_) -> None:
        raise InterruptedError

    job = Deployment(spark, tmp_path, "player_roster_history").feed(
        "battle_messages", []
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("panewright.plans.game.roster.versions_of", crash)
        job.feed("battle_history", [archived_battle(1, 0, loser="")]).run()
    history_df = job.feed("battle_history", [archived_battle(2, 1, loser="")]).run()
    assert to_sorted_rows(history_df) == [("A", 0, "Ann", "T1", at(0), None, 1)]
