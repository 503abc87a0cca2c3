"""Player activity metrics: sessions, concurrency, win bursts, win streaks and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from panewright.functions.clock import (
    ARRIVAL_COL,
    MICROS_PER_SECOND,
    MINUTE,
    SEQ_COL,
    add_seconds,
    floor_div,
    floor_time,
)
from panewright.operators import combiners
from panewright.operators.combiners import Combiner
from panewright.operators.running import assign_overlapping_slices, running_sums
from panewright.operators.sessions import as_fragments, assign_sessions
from panewright.operators.transforms import fan_out
from panewright.operators.windows import Sliding, window_aggregate
from panewright.plans.game.battles import (
    PLAY_SESSION,
    SCORE_WINDOW,
    are_distinct_ids,
    explode_players,
)
from panewright.sources import records
from panewright.sources.tables import BATTLE_HISTORY, BATTLE_MESSAGES
from panewright.storage import cut_lineage
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

ACTIVE_WINDOW = Sliding(300, 100)


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's wins and losses across all games and weapons."""
    gap = PLAY_SESSION.gap
    fragments = as_fragments(_read_known_players(spark, data_dir, "game_id"))
    return (
        assign_sessions(fragments, ["player_id"], gap)
        .groupBy(
            "player_id",
            col("first_ts").alias("window_start"),
            add_seconds("last_ts", gap).alias("window_end"),
        )
        .agg(
            count_if("won").alias("wins"),
            count_if(~col("won")).alias("losses"),
            count_distinct("game_id").alias("n_games"),
        )
    )


def concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent play sessions per 100-second window, for sizing game servers.

    Sessions are split at window boundaries, so each window has an independent running count that
    starts from zero.
    """
    window_size = SCORE_WINDOW.size
    sessions = window_aggregate(
        _read_known_players(spark, data_dir), ["player_id"], PLAY_SESSION, {}
    )
    window_starts = sequence(
        unix_micros(floor_time("window_start", window_size)),
        unix_micros("window_end") - 1,
        lit(window_size * MICROS_PER_SECOND),
    )
    segments = sessions.select(
        col("window_start").alias("joins"),
        col("window_end").alias("leaves"),
        explode(window_starts).alias("window_start"),
    ).withColumn("window_start", timestamp_micros("window_start"))
    deltas = fan_out(
        segments,
        ["window_start"],
        {"instant": greatest("joins", "window_start"), "change": lit(1)},
        {"instant": col("leaves"), "change": lit(-1)},
    ).where(col("instant") < add_seconds("window_start", window_size))
    net_deltas = deltas.groupBy("window_start", "instant").agg(
        F.sum("change").alias("change")
    )
    concurrency = running_sums(
        net_deltas,
        ["window_start"],
        ["instant"],
        floor_time("instant", 10),
        {"n": col("change")},
    )
    return concurrency.groupBy("window_start").agg(
        F.max("n").alias("peak_players"),
        min_by("instant", struct(-col("n"), "instant")).alias("peak_ts"),
    )


def win_burst_alerts(
    spark: SparkSession, data_dir: str, seconds: int = 30, min_burst: int = 6
) -> DataFrame:
    """Flag players with at least `min_burst` wins in any rolling window of `seconds` seconds.

    The burst size at each win is the difference of two running counts, which avoids a self-join.
    """
    wins = BATTLE_HISTORY.load(spark, data_dir).where(col("player_id") != "")
    wins = assign_overlapping_slices(
        wins.select(SEQ_COL, ARRIVAL_COL, "player_id").distinct(), reach=-seconds
    )
    player_window = Window.partitionBy("player_id", "slice").orderBy("micros")
    cumulative_frame = player_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = player_window.rangeBetween(
        Window.unboundedPreceding, -seconds * MICROS_PER_SECOND
    )
    bursts = (
        wins.withColumn("micros", unix_micros(ARRIVAL_COL))
        .withColumn(
            "burst", count("*").over(cumulative_frame) - count("*").over(expired_frame)
        )
        .where(~col("is_context"))
    )
    is_alert = col("burst") >= min_burst
    player_stats = bursts.groupBy("player_id").agg(
        F.max("burst").alias("max_burst"),
        F.min(when(is_alert, col(ARRIVAL_COL))).alias("first_alert_ts"),
        count_if(is_alert).alias("n_alerts"),
        count("*").alias("wins"),
    )
    return player_stats.where(col("n_alerts") > 0)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest win streak, choosing the earliest on a tie.

    Wins with the same cumulative loss count form one streak. Duplicate deliveries count once, and
    battles against oneself or an unknown opponent are excluded.
    """
    battles = BATTLE_HISTORY.load(spark, data_dir).where(
        are_distinct_ids("player_id", "loser_id")
    )
    outcomes = running_sums(
        explode_players(battles, ARRIVAL_COL, SEQ_COL).distinct(),
        keys=["player_id"],
        order=[ARRIVAL_COL, SEQ_COL],
        stretch=floor_time(ARRIVAL_COL, MINUTE),
        amounts={"defeats": (~col("won")).cast("int")},
    )
    wins = outcomes.where("won")
    streaks = wins.groupBy("player_id", "defeats").agg(
        count("*").alias("wins"),
        F.min(ARRIVAL_COL).alias("first"),
        F.max(ARRIVAL_COL).alias("last"),
    )
    rank_key = struct("wins", -col("defeats"))
    return streaks.groupBy("player_id").agg(
        F.max("wins").alias("wins"),
        max_by("first", rank_key).alias("first_win_ts"),
        max_by("last", rank_key).alias("last_win_ts"),
    )


def active_players_approx(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the distinct player count over a five-minute window sliding every 100 seconds."""
    job = Job(spark, data_dir, options)
    participants = explode_players(
        records.battles(job.read(BATTLE_MESSAGES), options.strict), ARRIVAL_COL
    )
    measures = {
        "n_battles": Combiner(col("won").cast("long"), F.sum),
        "active_players": combiners.approx_distinct("player_id"),
    }
    participants = job.watermarked(participants, ACTIVE_WINDOW.closing())
    return job.publish(window_aggregate(participants, [], ACTIVE_WINDOW, measures))


def player_retention(
    spark: SparkSession, data_dir: str, period: int = 5 * MINUTE
) -> DataFrame:
    """Compute retention per period, grouping players into cohorts by their first active period.

    Battles are deduplicated to one row per player and period before the shuffle by player.
    """
    period_index = floor_div(
        unix_micros(ARRIVAL_COL), period * MICROS_PER_SECOND
    ).alias("period")
    activity = (
        _read_known_players(spark, data_dir)
        .select("player_id", period_index)
        .distinct()
    )
    cohort = F.min("period").over(Window.partitionBy("player_id"))
    counts = cut_lineage(
        activity.withColumn("cohort", cohort).groupBy("cohort", "period").count()
    )
    periods = sequence("cohort", counts.select(F.max("period")).scalar())
    grid = counts.where(col("period") == col("cohort")).withColumn("periods", periods)
    grid = grid.select(
        "cohort", col("count").alias("size"), explode("periods").alias("period")
    )
    active_count = coalesce("count", lit(0))
    return grid.join(counts, ["cohort", "period"], "left").select(
        timestamp_seconds(col("cohort") * period).alias("cohort_start"),
        timestamp_seconds(col("period") * period).alias("period_start"),
        (col("period") - col("cohort")).alias("periods_since"),
        col("size").alias("cohort_players"),
        active_count.alias("active_players"),
        (active_count / col("size")).alias("retention"),
    )


def _read_known_players(
    spark: SparkSession, data_dir: str, *keep_cols: str
) -> DataFrame:
    participants = explode_players(
        BATTLE_HISTORY.load(spark, data_dir), ARRIVAL_COL, *keep_cols
    )
    return participants.where(col("player_id") != "")
