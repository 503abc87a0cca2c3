"""Business rules for sale profit and battle scoring."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# (maximum weapon rank lead, points); larger leads score BIG_LEAD_POINTS.
RANK_LEAD_POINTS = ((3, 1), (6, 2))
BIG_LEAD_POINTS = 3

# (maximum battle duration in seconds, points); longer battles score SLOW_BATTLE_POINTS.
BATTLE_TIME_POINTS = ((20, 4), (30, 3), (40, 2))
SLOW_BATTLE_POINTS = 1
MIN_SCORED_BATTLE_DURATION = 10

# Points for beating an opponent in a different map location.
MAP_BONUS = 3


def sale_profit() -> Column:
    """Compute units sold times margin. Profit is negative for returns and for sales below cost."""
    return col("pieces_sold") * (col("sell_price") - col("buy_rate"))


def weapon_points() -> Column:
    """Score the winner's weapon rank lead over the loser. Return null if either rank is null."""
    # Cast to decimal so that subtracting two 64-bit ranks cannot overflow.
    rank_lead = col("winner_rank").cast("decimal(20, 0)") - col("loser_rank")
    return _score_by_band(rank_lead, RANK_LEAD_POINTS, BIG_LEAD_POINTS)


def time_points() -> Column:
    """Return points for a quick win, or null if the battle is too short to be scored."""
    seconds = col("battle_time")
    points = _score_by_band(seconds, BATTLE_TIME_POINTS, SLOW_BATTLE_POINTS)
    return when(seconds >= MIN_SCORED_BATTLE_DURATION, points)


def map_points(bonus: int = MAP_BONUS) -> Column:
    """Return `bonus` if the players' map locations differ, else 0; null if either is null."""
    return (col("winner_map") != col("loser_map")).cast("long") * bonus


def total_points(map_bonus: int = MAP_BONUS) -> Column:
    """Return the total battle score, or null if any of its three components is null."""
    return weapon_points() + time_points() + map_points(map_bonus)


def _score_by_band(
    value: Column, bands: tuple[tuple[int, int], ...], default_points: int
) -> Column:
    points = when(value > bands[-1][0], default_points)
    for upper_bound, band_points in bands:
        points = points.when(value <= upper_bound, band_points)
    return points.cast("long")
