"""Logistic model of battle win probability.

The log odds are the difference between the two sides' summed *effects* (coefficients) for rank,
weapon, team and player. The model is a table with one row per effect, so it scales with the number
of players and never has to fit on one machine. Unseen feature values have an effect of 0.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, when

from panewright.functions.clock import ARRIVAL_COL, MINUTE, SEQ_COL, add_seconds
from panewright.operators.joins import join_lookup, estimate_lookup_bytes
from panewright.operators.transforms import fan_out
from panewright.operators.windows import ClosingTimes, transfer_watermark
from panewright.plans.game.battles import are_distinct_ids
from panewright.sources import records
from panewright.sources.tables import BATTLE_HISTORY, BATTLE_MESSAGES
from panewright.storage import SharedPath, load_or_build
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

# The (winner, loser) columns for each feature, ordered from most general to most specific.
FEATURE_COLUMNS = {
    "rank": ("winner_rank", "loser_rank"),
    "weapon": ("weapon", "loser_weapon"),
    "team": ("team_id", "loser_team_id"),
    "player": ("player_id", "loser_id"),
}

# L2 (ridge) regularisation strength, which shrinks the effects of rare values towards 0.
REG_PARAM = 2.0

# Both sides of a battle are updated simultaneously, so a full Newton step would overshoot.
STEP_SIZE = 0.8

# Clipping the log odds keeps every probability strictly between 0 and 1.
MAX_LOG_ODDS = 10.0

# How long deduplication state is retained after the watermark passes a battle.
DEDUP_RETENTION_SECONDS = 2 * MINUTE


class WinModel:
    """Win probability model holding each fitted feature's effect table and its estimated size."""

    def __init__(self):
        self._effects: dict[str, tuple[DataFrame, int]] = {}

    @classmethod
    def load_or_fit(cls, path: SharedPath, battles: DataFrame) -> "WinModel":
        """Load the model from `path`, fitting and saving any missing effect tables.

        Each feature is fitted in one pass over `battles`, on the residuals of earlier features.
        """
        model = cls()
        for feature in FEATURE_COLUMNS:
            effects = load_or_build(
                path / feature, lambda: model._fit(feature, battles)
            )
            model._effects[feature] = effects, estimate_lookup_bytes(effects, "value")
        return model

    def with_log_odds(self, battles: DataFrame) -> DataFrame:
        """Add the predicted `log_odds` of a win for the side in the winner columns."""
        effect_diffs = [lit(0.0)]
        for feature, (effects, size_bytes) in self._effects.items():
            winner_col = f"_{feature}_own"
            loser_col = f"_{feature}_other"
            battles = join_lookup(
                battles,
                effects,
                size_bytes,
                dict(zip(FEATURE_COLUMNS[feature], (winner_col, loser_col))),
                0.0,
            )
            effect_diffs.append(col(winner_col) - col(loser_col))
        clipped = greatest(
            least(reduce(add, effect_diffs), lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS)
        )
        return battles.withColumn("log_odds", clipped)

    def _fit(self, feature: str, battles: DataFrame) -> DataFrame:
        """Fit an effect per feature value with one Newton step on the regularised log loss."""
        winner_value, loser_value = map(col, FEATURE_COLUMNS[feature])
        predictions = self.with_log_odds(battles.where(winner_value != loser_value))
        residual = _sigmoid(-col("log_odds"))
        gradients = fan_out(
            predictions.withColumn("curvature", residual * (1 - residual)),
            ["curvature"],
            {"value": winner_value, "gradient": residual},
            {"value": loser_value, "gradient": -residual},
        )
        effect = STEP_SIZE * F.sum("gradient") / (F.sum("curvature") + REG_PARAM)
        return gradients.groupBy("value").agg(effect.alias("effect"))


def battle_win_model(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Train the win probability model on archived battles and score each battle in the stream.

    `p_a_wins` is the win probability of the player with the lower id. The model is saved as `model`
    in the output folder and reused on restart.
    """
    job = Job(spark, data_dir, options)
    has_distinct_players = are_distinct_ids("player_id", "loser_id")
    model = WinModel.load_or_fit(
        job.folder / "model", job.load(BATTLE_HISTORY).where(has_distinct_players)
    )

    def score_battles(batch_df: DataFrame) -> DataFrame:
        a_won = col("player_id") < col("loser_id")
        log_odds = col("log_odds")
        return model.with_log_odds(batch_df).select(
            SEQ_COL,
            least("player_id", "loser_id").alias("player_a"),
            greatest("player_id", "loser_id").alias("player_b"),
            a_won.alias("a_won"),
            _sigmoid(when(a_won, log_odds).otherwise(-log_odds)).alias("p_a_wins"),
        )

    battles = records.battles(job.read(BATTLE_MESSAGES), options.strict).where(
        has_distinct_players
    )
    input_cols = [
        column for column_pair in FEATURE_COLUMNS.values() for column in column_pair
    ]
    # Output does not wait for the watermark, so a drain need not advance it past the last arrival.
    closing_times = ClosingTimes(
        add_seconds(ARRIVAL_COL, DEDUP_RETENTION_SECONDS), last=col(ARRIVAL_COL)
    )
    watermarked = job.watermarked(
        battles.select(SEQ_COL, ARRIVAL_COL, *input_cols), closing_times
    )
    deduplicated = transfer_watermark(
        watermarked, "forgotten", closing_times.first
    ).dropDuplicates([SEQ_COL, "forgotten"])
    return job.publish(deduplicated, finish=score_battles)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
