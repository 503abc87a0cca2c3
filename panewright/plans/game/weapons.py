"""Battle scoring and aggregate statistics for players and weapons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    min_by,
    struct,
    when,
)

from panewright.functions import scoring
from panewright.functions.clock import ARRIVAL_COL, SEQ_COL
from panewright.functions.messages import join_fields, format_result
from panewright.operators import combiners
from panewright.operators.open_ended_panes import OpenEndedPanes
from panewright.operators.transforms import drop_null_rows
from panewright.operators.windows import window_aggregate
from panewright.plans.game.battles import BATTLE_KEY, PLAY_SESSION, are_distinct_ids
from panewright.sources import records
from panewright.sources.tables import BATTLE_HISTORY, BATTLE_MESSAGES
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import emit_open_ended_panes
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions


def weapon_session_score(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    map_bonus: int = scoring.MAP_BONUS,
) -> DataFrame:
    """Publish mean points per game, player, team and weapon for each session window in the stream.

    Example message: `('G1,U1,Vexqui,T1,Moths,Murkdart', 6.5)`.
    """
    job = Job(spark, data_dir, options)
    battles = records.scored_battles(
        job.read(BATTLE_MESSAGES), options.strict, map_bonus
    )
    measures = {"mean_points": combiners.mean("points")}
    battles = job.watermarked(battles, PLAY_SESSION.closing())
    scores = window_aggregate(battles, BATTLE_KEY, PLAY_SESSION, measures)
    return job.publish(
        scores, message=format_result(join_fields(*BATTLE_KEY), "mean_points")
    )


def session_early_panes(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    count: int = 5,
) -> DataFrame:
    """Emit running mean points per game, player and weapon every `count` battles in a session.

    Unlike `weapon_session_score`, this also emits results for sessions that never close.
    """
    keys = ["game_id", "player_id", "weapon"]
    pane_spec = OpenEndedPanes(keys, count, gap=PLAY_SESSION.gap, value="points")

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        return emit_open_ended_panes(batch_df, state, pane_spec).select(
            *keys,
            "window_start",
            "pane_index",
            "fire_reason",
            "fire_ts",
            col("running_rows").alias("n_battles"),
            (col("running_total") / col("running_rows")).alias("mean_points"),
        )

    job = Job(spark, data_dir, options)
    battles = records.scored_battles(job.read(BATTLE_MESSAGES), options.strict)
    points = battles.select(SEQ_COL, ARRIVAL_COL, *keys, "points")
    return job.publish_steps(points, process_batch, PLAY_SESSION.closing())


def battle_points(
    spark: SparkSession, data_dir: str, map_bonus: int = scoring.MAP_BONUS
) -> DataFrame:
    """Return each archived battle's score and its three components, for auditing and rescoring."""
    return BATTLE_HISTORY.load(spark, data_dir).select(
        SEQ_COL,
        join_fields(*BATTLE_KEY).alias("battle_key"),
        scoring.weapon_points().alias("weapon_points"),
        scoring.time_points().alias("time_points"),
        scoring.map_points(map_bonus).alias("map_points"),
        scoring.total_points(map_bonus).alias("points"),
    )


def best_weapon_per_player(
    spark: SparkSession, data_dir: str, min_wins: int = 3
) -> DataFrame:
    """Return each player's top weapon by mean points, among those with at least `min_wins` wins.

    Ties are broken by win count (descending), then by weapon name (ascending).
    """
    battles = BATTLE_HISTORY.load(spark, data_dir).withColumn(
        "points", scoring.total_points()
    )
    weapon_stats = (
        drop_null_rows(battles, "player_id", "weapon", "points")
        .groupBy("player_id", "weapon")
        .agg(F.count("*").alias("n_battles"), avg("points").alias("mean_points"))
        .where(col("n_battles") >= min_wins)
    )
    sort_key = struct(-col("mean_points"), -col("n_battles"), "weapon")
    best_weapon = min_by(struct("weapon", "n_battles", "mean_points"), sort_key)
    players = weapon_stats.groupBy("player_id").agg(
        best_weapon.alias("best"), F.count("*").alias("n_weapons")
    )
    return players.select("player_id", "best.*", "n_weapons")


def weapon_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head wins and mean battle duration per weapon pair, for game balancing."""
    battles = BATTLE_HISTORY.load(spark, data_dir).where(
        are_distinct_ids("weapon", "loser_weapon")
    )
    a_won = col("weapon") < col("loser_weapon")
    duration = col("battle_time")
    return battles.groupBy(
        least("weapon", "loser_weapon").alias("weapon_a"),
        greatest("weapon", "loser_weapon").alias("weapon_b"),
    ).agg(
        count_if(a_won).alias("wins_a"),
        count_if(~a_won).alias("wins_b"),
        (count_if(a_won) / F.count("*")).alias("win_rate_a"),
        avg(when(duration >= scoring.MIN_SCORED_BATTLE_DURATION, duration)).alias(
            "mean_battle_time"
        ),
    )
