"""Player and team ratings that weight each win by the strength of the opponent.

Both algorithms iterate a lookup join and a partial aggregate over battle counts pre-aggregated by
pair. Progress is checkpointed to shared storage, so losing an executor costs at most two iterations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_micros,
)

from panewright.functions.clock import ARRIVAL_COL, HOUR, MICROS_PER_SECOND, floor_div
from panewright.operators.joins import join_lookup, estimate_lookup_bytes
from panewright.operators.transforms import fan_out
from panewright.plans.game.battles import are_distinct_ids
from panewright.sources.tables import BATTLE_HISTORY
from panewright.storage import cached, cut_lineage, resolve_output_folder

# Standard Elo constants: initial rating, rating gap for 10:1 odds, and maximum change per update.
INITIAL_RATING = 1500.0
RATING_SCALE = 400
K_FACTOR = 32

_STANDINGS_SCHEMA = "id string, wins bigint, losses bigint, level double"
_LEVEL_COLUMNS = {"winner": "winner_level", "loser": "loser_level"}


def player_strength(spark: SparkSession, data_dir: str, updates: int = 20) -> DataFrame:
    """Fit Bradley-Terry player strengths with `updates` MM algorithm iterations (Hunter, 2004).

    As a prior, each player gets one win and one loss against an opponent of strength 1, which keeps
    the strengths of unbeaten and winless players finite and positive.
    """
    weight = col("count") / (col("winner_level") + col("loser_level"))
    strength = (F.sum("wins") + 1) / (2 / (F.max("level") + 1) + F.sum("weight"))

    with cached(_count_pairs(spark, data_dir, "player_id", "loser_id")) as pairs:
        initial_pairs = pairs.withColumns(
            dict.fromkeys(_LEVEL_COLUMNS.values(), lit(1.0))
        )
        standings = cut_lineage(_compute_standings(initial_pairs, weight, strength))
        lookup_bytes = estimate_lookup_bytes(standings, "id")
        for remaining in reversed(range(updates - 1)):
            rated_pairs = join_lookup(
                pairs, standings.select("id", "level"), lookup_bytes, _LEVEL_COLUMNS
            )
            standings = _compute_standings(rated_pairs, weight, strength)
            if remaining % 2 == 0:
                standings = cut_lineage(standings)
    return standings.toDF("player_id", "wins", "losses", "strength")


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team Elo ratings, carried forward from one UTC hour to the next.

    Each hourly update is proportional to the team's mean residual (actual minus expected score) in
    that hour's battles. Expected scores use the ratings at the start of the hour.
    """
    wins, losses = col("wins"), col("losses")
    rating_diff = col("winner_level") - col("loser_level")
    winner_residual = 1 - 1 / (1 + F.pow(10.0, -rating_diff / RATING_SCALE))
    mean_residual = F.sum((wins - losses) * col("weight")) / F.sum(wins + losses)
    new_rating = F.max("level") + K_FACTOR * mean_residual

    # Partition battles and standings by hour, so each iteration reads only the data it needs.
    scratch_dir = resolve_output_folder(spark)
    battles_dir = scratch_dir / "battles"
    standings_dir = scratch_dir / "standings"
    hour = floor_div(unix_micros(ARRIVAL_COL), HOUR * MICROS_PER_SECOND).alias("hour")
    pairs = _count_pairs(spark, data_dir, "team_id", "loser_team_id", hour)
    pairs.write.partitionBy("hour").parquet(battles_dir.uri)
    pairs = spark.read.schema(pairs.schema).parquet(battles_dir.uri)
    lookup_bytes = estimate_lookup_bytes(
        pairs.select(explode(array(*_LEVEL_COLUMNS)).alias("id")).distinct(), "id"
    )

    standings_dir.make_folder()
    standings = spark.read.schema(_STANDINGS_SCHEMA).parquet(standings_dir.uri)
    for hour_index in sorted(
        row.hour for row in pairs.select("hour").distinct().collect()
    ):
        previous_ratings = standings.select("id", col("level").alias("before"))
        rated_pairs = join_lookup(
            pairs.where(col("hour") == hour_index),
            previous_ratings,
            lookup_bytes,
            _LEVEL_COLUMNS,
            INITIAL_RATING,
        )
        all_teams = _compute_standings(rated_pairs, winner_residual, new_rating).join(
            previous_ratings, "id", "full"
        )
        path = (standings_dir / f"hour={hour_index}").uri
        all_teams.withColumn("level", coalesce("level", "before")).write.parquet(path)
        standings = spark.read.schema(_STANDINGS_SCHEMA).parquet(path)

    hourly_standings = spark.read.schema(f"{_STANDINGS_SCHEMA}, hour bigint").parquet(
        standings_dir.uri
    )
    return hourly_standings.where(isnotnull("wins")).select(
        col("id").alias("team_id"),
        timestamp_seconds(col("hour") * HOUR).alias("window_start"),
        "wins",
        "losses",
        col("level").alias("rating"),
    )


def _count_pairs(
    spark: SparkSession,
    data_dir: str,
    winner_col: str,
    loser_col: str,
    *extra_keys: Column,
) -> DataFrame:
    battles = BATTLE_HISTORY.load(spark, data_dir).where(
        are_distinct_ids(winner_col, loser_col)
    )
    return battles.groupBy(
        col(winner_col).alias("winner"), col(loser_col).alias("loser"), *extra_keys
    ).count()


def _compute_standings(
    rated_pairs: DataFrame, weight: Column, new_rating: Column
) -> DataFrame:
    """Return `id`, `wins`, `losses` and the updated rating (`level`) for each participant.

    `new_rating` is an aggregate expression over a participant's pairs, and can reference the
    `level`, `wins`, `losses` and `weight` columns.
    """

    def project_participant(
        role: str, wins: Column, losses: Column
    ) -> dict[str, Column]:
        return {
            "id": col(role),
            "level": col(_LEVEL_COLUMNS[role]),
            "wins": wins,
            "losses": losses,
        }

    count, zero = col("count"), lit(0)
    weighted_pairs = rated_pairs.withColumn("weight", weight)
    participants = fan_out(
        weighted_pairs,
        ["weight"],
        project_participant("winner", count, zero),
        project_participant("loser", zero, count),
    )
    return participants.groupBy("id").agg(
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        new_rating.alias("level"),
    )
