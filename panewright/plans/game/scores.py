"""Win counts per player and team on the live battle feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, lit, struct

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL
from panewright.functions.messages import format_result
from panewright.operators import combiners
from panewright.operators.combiners import Combiner
from panewright.operators.open_ended_panes import OpenEndedPanes
from panewright.operators.panes import PANE_COLUMNS
from panewright.operators.running import top_k_per_group
from panewright.operators.skew import with_group_totals
from panewright.operators.transforms import drop_null_rows
from panewright.operators.triggers import Trigger
from panewright.operators.windows import Session, window_aggregate
from panewright.plans.game.battles import (
    SCORE_KEY,
    SCORE_WINDOW,
    explode_wins_by_scope,
    score_fields,
    score_key,
)
from panewright.sources import records
from panewright.sources.tables import BATTLE_HISTORY, BATTLE_MESSAGES
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import emit_open_ended_panes, emit_panes
from panewright.streaming.job import Job
from panewright.streaming.keyed_table import KeyedTable, hash_partition
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions
from panewright.streaming.wall_clock import WallClockJob
from panewright.streaming.wall_clock_panes import WallClockTrigger

# A running score is refreshed after this many wins or seconds, whichever comes first.
REFRESH_WINS = 60
REFRESH_SECONDS = 30


def read_live_wins(job: Job) -> DataFrame:
    """Read the records from the live battle feed that identify a winner."""
    return records.wins(job.read(BATTLE_MESSAGES), job.options.strict)


def player_team_scores(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    count: int = REFRESH_WINS,
    delay: int = REFRESH_SECONDS,
) -> DataFrame:
    """Publish running win counts per player and per team in 100-second windows.

    Each pane is published as three messages: key, wins and firing timestamp.
    """

    def process_batch(battles: DataFrame, state: BatchState) -> DataFrame:
        wins = explode_wins_by_scope(battles)
        trigger = Trigger(count, delay)
        return _running_scores(
            emit_panes(wins, state, SCORE_KEY, SCORE_WINDOW, trigger)
        )

    job = Job(spark, data_dir, options)
    wins = read_live_wins(job).drop("game_id")
    return job.publish_steps(
        wins, process_batch, SCORE_WINDOW.closing(), _score_messages()
    )


def wall_clock_scores(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    count: int = REFRESH_WINS,
    delay: int = REFRESH_SECONDS,
) -> DataFrame:
    """Publish `player_team_scores` in processing time, so panes fire even when the feed is idle.

    Each pane is timestamped when it is emitted. The assignment of wins to panes depends on when
    they are read, but a window's last pane always holds its total.
    """
    job = WallClockJob(spark, data_dir, options, WallClockTrigger(count, delay))
    wins = explode_wins_by_scope(read_live_wins(job))
    message = _score_messages()
    return job.publish_panes(
        wins, SCORE_KEY, SCORE_WINDOW, None, _running_scores, message
    )


def all_time_team_wins(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    count: int = REFRESH_WINS,
    delay: int = REFRESH_SECONDS,
) -> DataFrame:
    """Publish all-time win counts per team, refreshed every `count` wins or `delay` seconds."""
    pane_spec = OpenEndedPanes(["team_id"], count, delay=delay)

    def process_batch(wins: DataFrame, state: BatchState) -> DataFrame:
        return emit_open_ended_panes(wins, state, pane_spec).select(
            "team_id",
            "pane_index",
            "fire_reason",
            "fire_ts",
            col("n_rows").alias("new_wins"),
            col("running_rows").alias("wins"),
        )

    job = Job(spark, data_dir, options)
    wins = read_live_wins(job).select(SEQ_COL, ARRIVAL_COL, "team_id")
    return job.publish_steps(wins, process_batch, Session(delay).closing())


def final_scores(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish win counts per player and per team once, when each 100-second window closes."""
    job = Job(spark, data_dir, options)
    return job.publish(_final_scores(job), message=format_result(score_key(), "wins"))


def leaderboards(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    places: int = 10,
) -> DataFrame:
    """Publish the top players and teams by wins for each 100-second window of the live feed."""
    job = Job(spark, data_dir, options)
    group_keys = ["scope", "window_start", "window_end"]

    def rank_scores(closed_windows: DataFrame) -> DataFrame:
        order = [desc("wins"), asc("entity_id"), asc("entity_name")]
        top_scores = top_k_per_group(closed_windows, group_keys, order, places)
        return top_scores.select(
            *group_keys, "place", "entity_id", "entity_name", "wins"
        )

    return job.publish(_final_scores(job), finish=rank_scores)


def player_share_of_team(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish each player's share of their team's wins per 100-second window of the live feed."""
    job = Job(spark, data_dir, options)
    wins = job.watermarked(read_live_wins(job), SCORE_WINDOW.closing())
    player_keys = ["team_id", "player_id"]
    team_window_keys = ["team_id", "window_start"]
    scores = window_aggregate(
        wins, player_keys, SCORE_WINDOW, {"wins": combiners.count()}
    )

    def add_win_share(closed_windows: DataFrame) -> DataFrame:
        measures = {"team_wins": combiners.total("wins")}
        with_totals = with_group_totals(
            closed_windows, team_window_keys, measures, salt_by="player_id"
        )
        return with_totals.drop("window_end").withColumn(
            "win_share", col("wins") / col("team_wins")
        )

    return job.publish(scores, finish=add_win_share)


def player_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    sections: int = 16,
) -> DataFrame:
    """Maintain a table of each player's all-time wins, latest name and latest team.

    The table is backfilled from the archive and then upserted from the live feed. It stores the
    latest win's arrival time, so an out-of-order win does not overwrite the name or team.
    `sections` is the number of hash partitions; choose it based on the table's size on the first run.
    """
    job = Job(spark, data_dir, options)
    profile_cols = ["player_name", "team_id", "team_name"]
    measures = {
        "wins": combiners.count(),
        "first_win_ts": combiners.least(ARRIVAL_COL),
        "latest_win": Combiner(
            struct(ARRIVAL_COL, SEQ_COL, "is_live", *profile_cols), F.max
        ),
    }

    def aggregate_totals(wins: DataFrame, live: bool) -> DataFrame:
        by_player = wins.withColumn("is_live", lit(live)).groupBy("player_id")
        return by_player.agg(*combiners.partial_aggregates(measures))

    def upsert_batch(wins: DataFrame, batch_id: int) -> None:
        table.accumulate(batch_id, aggregate_totals(wins, live=True), measures)

    table = KeyedTable(
        job.folder / "table", ["player_id"], hash_partition("player_id", sections)
    )
    archive = drop_null_rows(job.load(BATTLE_HISTORY), "player_id")
    table.create_if_missing(aggregate_totals(archive, live=False))
    job.add_sink("merge", read_live_wins(job), upsert_batch)
    job.run()
    latest_win = col("latest_win")
    return table.read().select(
        "player_id",
        *(latest_win[name].alias(name) for name in profile_cols),
        "wins",
        "first_win_ts",
        latest_win[ARRIVAL_COL].alias("last_win_ts"),
    )


def _final_scores(job: Job) -> DataFrame:
    wins = job.watermarked(
        explode_wins_by_scope(read_live_wins(job)), SCORE_WINDOW.closing()
    )
    return window_aggregate(wins, SCORE_KEY, SCORE_WINDOW, {"wins": combiners.count()})


def _running_scores(panes: DataFrame) -> DataFrame:
    return panes.select(*SCORE_KEY, *PANE_COLUMNS, col("running_rows").alias("wins"))


def _score_messages() -> Column:
    return explode(score_fields(score_key(), col("wins"), col("fire_ts")))
