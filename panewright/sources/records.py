"""Parse raw lines into typed sale and battle records, in batch or streaming mode.

Each parser takes a DataFrame with a binary or string `value` column and preserves other columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    make_valid_utf8,
    raise_error,
    size,
    timestamp_seconds,
    when,
)

from panewright.functions.general import evaluate_once
from panewright.functions.lines import parse_integer, split_fields
from panewright.functions.scoring import (
    MAP_BONUS,
    MIN_SCORED_BATTLE_DURATION,
    sale_profit,
    total_points,
)

# Reasons for rejecting a malformed line, in the order they are checked.
REJECT_REASONS = ("no_value", "bad_utf8", "too_few_fields", "bad_integer")

# Point-of-sale terminals send the event time as unsigned 32-bit epoch seconds.
MAX_SALE_EPOCH_SECONDS = 2**32 - 1


@dataclass(frozen=True)
class RecordLayout:
    """The required leading fields of a line and the subset that must parse as integers."""

    fields: tuple[str, ...]
    integers: tuple[str, ...] = ()


SALE_LAYOUT = RecordLayout(
    fields=(
        "store_id",
        "store_location",
        "product_id",
        "product_category",
        "pieces_sold",
        "buy_rate",
        "sell_price",
        "event_ts",
    ),
    integers=("pieces_sold", "buy_rate", "sell_price"),
)

BATTLE_LAYOUT = RecordLayout(
    fields=(
        "game_id",
        "player_id",
        "player_name",
        "team_id",
        "team_name",
        "weapon",
        "winner_rank",
        "winner_map",
        "loser_id",
        "loser_name",
        "loser_team_id",
        "loser_team_name",
        "loser_weapon",
        "loser_rank",
        "loser_map",
        "battle_time",
    ),
    integers=("winner_rank", "loser_rank", "battle_time"),
)

# Counting wins only requires the leading fields of a battle line.
WIN_LAYOUT = RecordLayout(BATTLE_LAYOUT.fields[:5])


def parse_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add the fields of `layout` and `reject_reason`, which is null for a well-formed line.

    Malformed lines retain any fields that could be parsed.
    """
    raw_fields = split_fields(col("value"), len(layout.fields))
    lines = lines.withColumn("_fields", evaluate_once(raw_fields))

    fields = {name: get("_fields", index) for index, name in enumerate(layout.fields)}
    fields.update({name: parse_integer(fields[name]) for name in layout.integers})
    no_value, bad_utf8, too_few_fields, bad_integer = REJECT_REASONS
    reason = (
        when(isnull("value"), no_value)
        .when(isnull("_fields"), bad_utf8)
        .when(size("_fields") < len(layout.fields), too_few_fields)
    )
    for name in layout.integers:
        reason = reason.when(isnull(name), bad_integer)
    return lines.withColumns(fields).withColumn("reject_reason", reason).drop("_fields")


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Parse sale lines. An invalid event time becomes null and does not reject the line."""
    seconds = parse_integer(col("event_ts"))
    event_ts = timestamp_seconds(
        when(seconds.between(0, MAX_SALE_EPOCH_SECONDS), seconds)
    )
    return parse_lines(lines, SALE_LAYOUT).withColumn("event_ts", event_ts)


def well_formed(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Drop the rejected lines or, if `strict`, fail the job at the first one."""
    return parsed_df.where(_validation_filter(strict)).drop("value", "reject_reason")


def is_fatal_sale_line(locations: Sequence[str]) -> Column:
    """Return a predicate for malformed lines whose location is in `locations` or is null."""
    return isnotnull("reject_reason") & _location_matches_or_null(locations)


def sales(
    lines: DataFrame, locations: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Return well-formed sales with a `profit` column, optionally filtered to `locations`.

    Lines from other locations are dropped without validation, so they never fail a `strict` run.
    """
    predicate = _validation_filter(strict)
    if locations is not None:
        predicate = when(_location_matches_or_null(locations), predicate)
    valid_df = parse_sale_lines(lines).where(predicate).drop("value", "reject_reason")
    return valid_df.withColumn("profit", sale_profit())


def battles(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `lines` and return the well-formed battles."""
    return well_formed(parse_lines(lines, BATTLE_LAYOUT), strict)


def wins(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the game and the winning player and team, without validating the remaining fields."""
    return well_formed(parse_lines(lines, WIN_LAYOUT), strict)


def scored_battles(
    lines: DataFrame, strict: bool = False, map_bonus: int = MAP_BONUS
) -> DataFrame:
    """Return well-formed battles that meet the minimum scoring duration, with a `points` column."""
    too_short_reason = when(
        col("battle_time") < MIN_SCORED_BATTLE_DURATION, "too_short_to_score"
    )
    parsed_df = parse_lines(lines, BATTLE_LAYOUT)
    parsed_df = parsed_df.withColumn(
        "reject_reason", coalesce("reject_reason", too_short_reason)
    )
    return well_formed(parsed_df, strict).withColumn("points", total_points(map_bonus))


def _location_matches_or_null(locations: Sequence[str]) -> Column:
    return isnull("store_location") | col("store_location").isin(*locations)


def _validation_filter(strict: bool) -> Column:
    is_valid = isnull("reject_reason")
    if not strict:
        return is_valid
    line = make_valid_utf8(col("value").cast("string"))
    error_message = format_string("rejected line (%s): %s", "reject_reason", line)
    return when(is_valid, True).otherwise(raise_error(error_message))
