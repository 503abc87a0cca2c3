"""Match analytics: lead changes, game summaries, revenge battles and rival groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from panewright.functions.clock import (
    ARRIVAL_COL,
    MINUTE,
    SEQ_COL,
    add_seconds,
    floor_div,
    floor_time,
)
from panewright.operators import combiners
from panewright.operators.components import connected_components
from panewright.operators.running import assign_overlapping_slices, running_sums
from panewright.operators.sessions import assign_sessions, build_session_fragments
from panewright.operators.skew import with_group_totals
from panewright.operators.transforms import fan_out, drop_null_rows
from panewright.operators.windows import ClosingTimes, Session
from panewright.plans.game.battles import are_distinct_ids
from panewright.plans.game.scores import read_live_wins
from panewright.sources import records
from panewright.sources.tables import BATTLE_HISTORY, BATTLE_MESSAGES
from panewright.storage import cut_lineage
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import OpenSessions, arrival_order_key
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

# Lead changes are numbered in buckets of this many wins to avoid skew from long-running games.
WINS_PER_BUCKET = 10_000


def team_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead changes in each game. Tying the score does not change the lead.

    The leader is always the first team to reach the top score, so no sequential replay is needed:
    the lead changes wherever the first team to reach n wins was not the first to reach n - 1.
    """
    battles = drop_null_rows(BATTLE_HISTORY.load(spark, data_dir), "game_id", "team_id")
    scores = running_sums(
        battles.select("game_id", "team_id", ARRIVAL_COL, SEQ_COL),
        keys=["game_id", "team_id"],
        order=[ARRIVAL_COL, SEQ_COL],
        stretch=floor_time(ARRIVAL_COL, MINUTE),
        amounts={"wins": lit(1)},
    ).withColumn("win", struct(ARRIVAL_COL, SEQ_COL, "team_id"))
    current_and_next_scores = fan_out(
        scores,
        ["game_id", "win"],
        {"wins": col("wins"), "reaches": lit(True)},
        {"wins": col("wins") + 1, "reaches": lit(False)},
    )
    leading_win = F.min(when(col("reaches"), col("win")))
    previous_leading_win = F.min(when(~col("reaches"), col("win")))
    changes = (
        current_and_next_scores.groupBy("game_id", "wins")
        .agg(
            leading_win[ARRIVAL_COL].alias(ARRIVAL_COL),
            leading_win["team_id"].alias("team_id"),
            previous_leading_win["team_id"].alias("previous_team_id"),
        )
        .where((col("wins") == 1) | (col("team_id") != col("previous_team_id")))
    )
    bucket = floor_div(col("wins"), WINS_PER_BUCKET)
    numbered = running_sums(
        cut_lineage(changes), ["game_id"], ["wins"], bucket, {"n": lit(1)}
    )
    change_index = (col("n") - 1).alias("change_index")
    return numbered.select(
        "game_id", change_index, ARRIVAL_COL, "team_id", "wins", "previous_team_id"
    )


def game_summaries(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    idle: int = 300,
) -> DataFrame:
    """Emit each game's counts, time range and winning team after `idle` seconds of inactivity.

    State for an open game is stored as one row per team and winner, so a long-running game never
    accumulates into a single unbounded value.
    """
    winner_keys = ["team_id", "player_id"]
    session_keys = ["game_id", "first_ts", "last_ts"]

    def process_batch(wins: DataFrame, state: BatchState) -> DataFrame:
        sessions = OpenSessions(state, ["game_id"], idle)
        measures = {"wins": combiners.count()}
        new_fragments = build_session_fragments(
            sessions.admit(wins), ["game_id", *winner_keys], idle, measures
        )
        sessionized = assign_sessions(sessions.resume(new_fragments), ["game_id"], idle)
        team_and_player_totals = (
            sessions.close(
                sessionized.groupBy(*session_keys, *winner_keys).agg(
                    F.sum("wins").alias("wins")
                )
            )
            .groupingSets(
                [(*session_keys, "team_id"), (*session_keys, "player_id")],
                *session_keys,
                *winner_keys,
            )
            .agg(F.sum("wins").alias("wins"))
        )
        team_wins = when(isnotnull("team_id"), col("wins"))
        rank_key = when(isnotnull("team_id"), struct(-col("wins"), "team_id"))
        return team_and_player_totals.groupBy(*session_keys).agg(
            F.sum(team_wins).alias("n_battles"),
            count("player_id").alias("n_winners"),
            min_by("team_id", rank_key).alias("top_team_id"),
            F.max(team_wins).alias("top_team_wins"),
        )

    job = Job(spark, data_dir, options)
    wins = read_live_wins(job).select(ARRIVAL_COL, "game_id", *winner_keys)
    return job.publish_steps(wins, process_batch, Session(idle).closing())


def match_revenges(battles: DataFrame, within: int) -> DataFrame:
    """Add the loser's next win over the same opponent, if less than `within` seconds later.

    A window function scans each pair's battles in reverse chronological order and tracks each
    player's next win, which avoids a self-join.
    """
    pair = [least("player_id", "loser_id"), greatest("player_id", "loser_id")]
    lookahead_frame = (
        Window.partitionBy("game_id", "pair", "slice")
        .orderBy(desc("micros"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lower_id_won = col("player_id") < col("loser_id")
    battle = struct(ARRIVAL_COL, SEQ_COL)
    next_win_of_loser = when(
        lower_id_won, F.min(when(~lower_id_won, battle)).over(lookahead_frame)
    ).otherwise(F.min(when(lower_id_won, battle)).over(lookahead_frame))
    revenge = when(
        col("next")[ARRIVAL_COL] < add_seconds(ARRIVAL_COL, within), col("next")
    )
    return (
        assign_overlapping_slices(battles, reach=within)
        .withColumns({"pair": array(*pair), "micros": unix_micros(ARRIVAL_COL)})
        .withColumn("next", next_win_of_loser)
        .where(~col("is_context"))
        .select(
            *battles.columns,
            revenge[SEQ_COL].alias("revenge_seq"),
            revenge[ARRIVAL_COL].alias("revenge_ts"),
        )
    )


def revenge_battles(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    within: int = 30,
) -> DataFrame:
    """Match each defeat on the live feed with its revenge win, or with nulls on timeout.

    A battle is treated as late data if it would have been the revenge for an already emitted defeat.
    """
    join_keys = ["game_id", "player_id", "loser_id"]
    deadline = add_seconds(ARRIVAL_COL, within)
    cutoff = arrival_order_key(coalesce("revenge_ts", deadline), col("revenge_seq"))
    is_before_cutoff = arrival_order_key(col(ARRIVAL_COL), col(SEQ_COL)) < col(
        "answered"
    )

    def process_batch(battles: DataFrame, state: BatchState) -> DataFrame:
        pending = state.table("undecided")
        emitted = state.table("reported")
        if (cutoffs := emitted.earlier) is not None:
            cutoffs = cutoffs.groupBy("game_id", "loser_id", "player_id").agg(
                F.max(cutoff)
            )
            cutoffs = cutoffs.toDF(*join_keys, "answered")
        battles = state.admit(
            battles, state.had_passed(deadline), cutoffs, join_keys, is_before_cutoff
        )
        battles = pending.resume(battles)
        pending.keep(battles.where(~state.has_passed(deadline)))
        finalized = match_revenges(battles.distinct(), within).where(
            state.has_passed(deadline)
        )
        finalized = state.reused(finalized)
        emitted.keep(
            emitted.resume(finalized).where(
                ~state.has_passed(add_seconds(deadline, within))
            )
        )
        return finalized

    job = Job(spark, data_dir, options)
    battles = records.battles(job.read(BATTLE_MESSAGES), options.strict)
    battles = battles.where(are_distinct_ids("player_id", "loser_id")).select(
        SEQ_COL, ARRIVAL_COL, *join_keys
    )
    return job.publish_steps(battles, process_batch, ClosingTimes(deadline, deadline))


def rival_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into connected components, treating each battle as an edge."""
    edges = (
        BATTLE_HISTORY.load(spark, data_dir)
        .select("player_id", "loser_id")
        .replace("", None)
    )
    members = connected_components(edges, "player_id", "loser_id").toDF(
        "player_id", "group_id"
    )
    measures = {"group_size": combiners.count()}
    return with_group_totals(members, ["group_id"], measures, salt_by="player_id")
