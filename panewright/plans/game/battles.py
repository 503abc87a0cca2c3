"""Keys, windows and battle transformations shared by the game jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL, format_utc_timestamp
from panewright.functions.messages import join_fields
from panewright.operators.transforms import fan_out
from panewright.operators.windows import Session, Tumbling

BATTLE_KEY = ("game_id", "player_id", "player_name", "team_id", "team_name", "weapon")
SCORE_KEY = ("scope", "entity_id", "entity_name")

SCORE_WINDOW = Tumbling(100)
PLAY_SESSION = Session(30)


def explode_wins_by_scope(battles: DataFrame) -> DataFrame:
    """Explode each battle into a player win and a team win, both keyed by `SCORE_KEY`."""

    def build_scope_columns(scope: str, prefix: str) -> dict[str, Column]:
        return dict(
            zip(SCORE_KEY, [lit(scope), col(f"{prefix}_id"), col(f"{prefix}_name")])
        )

    return fan_out(
        battles,
        [SEQ_COL, ARRIVAL_COL],
        build_scope_columns("Player", "player"),
        build_scope_columns("Team", "team"),
    )


def score_key() -> Column:
    """`SCORE_KEY` as consumers know it, like `Team ,T1,Moths`, with a space before the comma."""
    return join_fields(concat("scope", lit(" ")), "entity_id", "entity_name")


def score_fields(key: Column, wins: Column, timestamp: Column) -> Column:
    """Build the array of three messages published for a score: key, wins and timestamp."""
    return array(key, wins.cast("string"), format_utc_timestamp(timestamp))


def explode_players(battles: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each battle into a winner row and a loser row, each with `player_id` and `won`."""
    winner = {"player_id": col("player_id"), "won": lit(True)}
    loser = {"player_id": col("loser_id"), "won": lit(False)}
    return fan_out(battles, list(keep_cols), winner, loser)


def are_distinct_ids(left_col: str, right_col: str) -> Column:
    """Check that two ids are non-null, non-empty and different from each other."""
    return (
        (col(left_col) != "")
        & (col(right_col) != "")
        & (col(left_col) != col(right_col))
    )
