"""Windowed jobs parameterized by row functions and aggregates. The defaults are examples."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from panewright.functions.clock import ARRIVAL_COL
from panewright.operators import combiners
from panewright.operators.combiners import Combiner, Measures
from panewright.operators.panes import PANE_COLUMNS, FixedPanes
from panewright.operators.reducers import Reducer
from panewright.operators.transforms import RowFunction, fan_out, filter_map, flat_map
from panewright.operators.triggers import Trigger
from panewright.operators.windows import ClosingTimes, Sliding, window_aggregate
from panewright.plans.game.battles import (
    SCORE_WINDOW,
    score_fields,
    score_key,
    explode_wins_by_scope,
)
from panewright.plans.retail.sales import (
    PRODUCT_SESSION,
    STORE_SLIDING_WINDOW,
    STORE_WINDOW,
    prepare_archived_sales,
)
from panewright.plans.retail.triggered_profit import COUNT_OR_DELAY
from panewright.sources.tables import BATTLE_HISTORY, STORE_HISTORY
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import emit_panes
from panewright.streaming.job import Job
from panewright.streaming.options import BATCH_OPTIONS, DEFAULT_OPTIONS, RunOptions

WINDOW_KINDS = {
    "tumbling": STORE_WINDOW,
    "sliding": STORE_SLIDING_WINDOW,
    "session": PRODUCT_SESSION,
}


def sold_below_cost(sales: DataFrame) -> Column:
    return (sales.pieces_sold > 0) & (sales.sell_price < sales.buy_rate)


def category_and_loss(sales: DataFrame) -> Column:
    category = when(sales.product_category != "", sales.product_category).otherwise(
        "unknown"
    )
    return struct(category, sales.pieces_sold * (sales.buy_rate - sales.sell_price))


def most_extreme(values: Column) -> Column:
    """Return the value with the largest magnitude, preferring the positive one on a tie."""
    return when(F.max(values) >= -F.min(values), F.max(values)).otherwise(F.min(values))


def has_markup(sales: DataFrame) -> Column:
    has_positive_amounts = (
        (sales.pieces_sold > 0) & (sales.buy_rate > 0) & (sales.sell_price > 0)
    )
    return sales.store_id.isNotNull() & has_positive_amounts


def markups() -> Measures:
    """Return measures for the quantity-weighted mean markup and the minimum markup."""
    markup = col("sell_price") / col("buy_rate")
    return {
        "mean_markup": combiners.weighted_mean(markup, col("pieces_sold")),
        "min_markup": Combiner(markup, F.min),
    }


def key_count_and_time(scores: DataFrame) -> Column:
    return score_fields(scores.score_key, scores.wins, scores.stamp)


def custom_map_filter(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = BATCH_OPTIONS,
    predicate: RowFunction = sold_below_cost,
    to_pair: RowFunction = category_and_loss,
) -> DataFrame:
    """Filter sales, map them to key-value pairs, then count and sum per key and 20-second window.

    The default functions compute losses per category.
    """
    job = Job(spark, data_dir, options)
    pairs = filter_map(job.read(STORE_HISTORY), predicate, to_pair)
    pairs = job.watermarked(pairs, STORE_WINDOW.closing())
    measures = {"n_rows": combiners.count(), "loss": combiners.total("value")}
    totals = window_aggregate(pairs, ["key"], STORE_WINDOW, measures)
    return job.publish(totals.withColumnRenamed("key", "category"))


def custom_combiner(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = BATCH_OPTIONS,
    aggregate: Callable[[Column], Column] | Reducer = most_extreme,
) -> DataFrame:
    """Apply a custom aggregate to each store's profit over tumbling, sliding and session windows.

    `aggregate` is either built from Spark aggregate functions or a Python `Reducer`. In both cases
    it is also used to merge its own partial results. The default picks the sale profit with the
    largest magnitude.
    """
    job = Job(spark, data_dir, options)
    sales = prepare_archived_sales(job.read(STORE_HISTORY), "store_id")
    if isinstance(aggregate, Reducer):
        sales = aggregate.thin_out(sales, ["store_id"], "profit")
        combiner = aggregate.combiner("profit", sales.schema["profit"].dataType)
    else:
        combiner = Combiner(col("profit"), aggregate)
    closing_times = ClosingTimes.of_all(
        *(window.closing() for window in WINDOW_KINDS.values())
    )
    sales, measures = job.watermarked(sales, closing_times), {
        "extreme_profit": combiner
    }
    window_results = (
        window_aggregate(sales, ["store_id"], window, measures).select(
            lit(kind).alias("window_kind"), "*"
        )
        for kind, window in WINDOW_KINDS.items()
    )
    return job.publish(reduce(DataFrame.unionByName, window_results))


def triggered_aggregate(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    predicate: RowFunction = has_markup,
    aggregate: Callable[[], Measures] = markups,
    window: Sliding = STORE_WINDOW,
    trigger: Trigger = COUNT_OR_DELAY,
    pane_modes: Sequence[str] = ("discarding", "accumulating"),
) -> DataFrame:
    """Emit a custom aggregate per store when `trigger` fires; by default, mean and minimum markup.

    Each pane produces one row per mode: `discarding` covers only that pane's sales, and
    `accumulating` covers all sales in the window so far.
    """
    measures = aggregate()
    delta_cols = {name: col(name) for name in ("n_rows", *measures)}
    running_cols = dict(
        zip(delta_cols, (col(f"running_{name}") for name in ("rows", *measures)))
    )
    cols_by_mode = {"discarding": delta_cols, "accumulating": running_cols}
    projections = [{"mode": lit(mode), **cols_by_mode[mode]} for mode in pane_modes]

    def process_batch(sales: DataFrame, state: BatchState) -> DataFrame:
        # Restore pruned columns as nulls so that the state schema is the same in every run.
        sales = sales.withColumns(null_cols)
        panes = emit_panes(sales, state, ["store_id"], window, trigger, measures)
        pane_cols = ["store_id", *PANE_COLUMNS]
        return fan_out(panes, pane_cols, *projections).select(
            "mode", *pane_cols, *delta_cols
        )

    job = Job(spark, data_dir, options.prompt())
    sales = job.read(STORE_HISTORY)
    sales, unused_cols = sales.where(predicate(sales)), []
    # Late rows are diverted with all their columns, so prune only in single-batch runs,
    # which have no late rows.
    if not sales.isStreaming or job.drains_in_first_batch():
        pane_rule = FixedPanes(["store_id"], window, trigger, measures)
        unused_cols = sorted(pane_rule.unused_columns(pane_rule.assign(sales)))
    null_cols = {
        name: lit(None).cast(sales.schema[name].dataType) for name in unused_cols
    }
    return job.publish_steps(
        sales.drop(*unused_cols), process_batch, window.closing(), by_arrival=True
    )


def flat_map_fields(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = BATCH_OPTIONS,
    expand: RowFunction = key_count_and_time,
) -> DataFrame:
    """Flat-map each player and team score into messages with `expand`, and publish them.

    A score has `score_key`, `wins` and `stamp` (its latest arrival time). By default, each of these
    fields becomes one message.
    """
    job = Job(spark, data_dir, options)
    wins = explode_wins_by_scope(job.read(BATTLE_HISTORY)).withColumn(
        "score_key", score_key()
    )
    measures = {"wins": combiners.count(), "stamp": combiners.greatest(ARRIVAL_COL)}
    wins = job.watermarked(wins, SCORE_WINDOW.closing())
    scores = window_aggregate(wins, ["score_key"], SCORE_WINDOW, measures)
    fields = flat_map(scores, expand, "field_index", "message")
    results = fields.select("score_key", "window_start", "field_index", "message")
    return job.publish(results, message=col("message"))
