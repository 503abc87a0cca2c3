"""Business reports on profit: rankings, subtotals, trends and attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, grouping, lag, when

from panewright.functions.clock import (
    ARRIVAL_COL,
    HOUR,
    MINUTE,
    floor_time,
    to_utc_date,
)
from panewright.operators import combiners
from panewright.operators.running import top_k_per_group
from panewright.operators.sessions import assign_sessions, build_session_fragments
from panewright.operators.windows import Tumbling, window_aggregate
from panewright.plans.retail.archive import tumbling_window
from panewright.plans.retail.sales import (
    CITIES,
    PRODUCT_SESSION,
    STORE_WINDOW,
    prepare_archived_sales,
    count_and_profit,
    read_live_sales,
)
from panewright.sources.tables import STORE_HISTORY
from panewright.storage import cut_lineage
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions


def top_products_per_window(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
    places: int = 5,
) -> DataFrame:
    """Publish each city's top products by profit per five-minute window of the live stream."""
    job = Job(spark, data_dir, options)
    keys = ["store_location", "product_id"]
    window = Tumbling(5 * MINUTE)
    sales = job.watermarked(read_live_sales(job, cities), window.closing())
    product_totals = window_aggregate(sales, keys, window, count_and_profit())
    group_cols = ["store_location", "window_start", "window_end"]

    def rank_products(closed_windows: DataFrame) -> DataFrame:
        top_products = top_k_per_group(
            closed_windows, group_cols, [desc("profit"), asc("product_id")], places
        )
        return top_products.select(
            *group_cols, "place", "product_id", "n_rows", "profit"
        )

    return job.publish(product_totals, finish=rank_products)


def location_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly units sold and profit by city and category, with city and chain subtotals."""
    sales = prepare_archived_sales(STORE_HISTORY.load(spark, data_dir))
    hour = "window_start"
    city = "store_location"
    category = "product_category"
    aggregates = {
        "n_rows": count("*"),
        "n_losses": count_if(col("profit") < 0),
        "pieces": F.sum("pieces_sold"),
        "profit": F.sum("profit"),
    }
    # Pre-aggregate at the finest grain so the grouping sets do not triple the raw sales rows.
    category_totals = sales.groupBy(
        floor_time(ARRIVAL_COL, HOUR).alias(hour), city, category
    ).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    grain = (
        when(grouping(city) == 1, "chain")
        .when(grouping(category) == 1, "location")
        .otherwise("category")
    )
    return (
        category_totals.groupingSets(
            [(hour, city, category), (hour, city), (hour,)], hour, city, category
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in aggregates))
        .select(hour, "grain", city, category, *aggregates)
    )


def store_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store profit per window, with window-over-window change and a daily running total."""
    by_store = Window.partitionBy("store_id").orderBy("window_start")
    by_store_day = Window.partitionBy("store_id", to_utc_date("window_start")).orderBy(
        "window_start"
    )
    is_adjacent = lag("window_end").over(by_store) == col("window_start")
    previous_profit = when(is_adjacent, lag("profit").over(by_store)).otherwise(0)
    windows = tumbling_window(spark, data_dir).withColumn(
        "previous_profit", previous_profit
    )
    return windows.select(
        "store_id",
        "window_start",
        "profit",
        "previous_profit",
        (col("profit") - col("previous_profit")).alias("profit_change"),
        F.sum("profit").over(by_store_day).alias("day_profit"),
    )


def session_window_attribution(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Attribute each product session's profit to the store windows that contain its sales."""
    history = STORE_HISTORY.load(spark, data_dir).where(
        col("store_location").isin(*cities)
    )
    sales = prepare_archived_sales(history, "store_id", "product_id")
    sales = sales.withColumn("window_start", floor_time(ARRIVAL_COL, STORE_WINDOW.size))
    window_keys = ["store_id", "window_start"]
    gap = PRODUCT_SESSION.gap
    measures = {"session_profit": combiners.total("profit")}
    fragment_keys = ["product_id", *window_keys]
    fragments = cut_lineage(
        build_session_fragments(
            sales, fragment_keys, gap, {"profit": measures["session_profit"]}
        )
    )
    sessionized = assign_sessions(fragments, ["product_id"], gap, measures)
    session_keys = ["product_id", col("first_ts").alias("session_start")]
    attributed = sessionized.groupBy(*session_keys, *window_keys).agg(
        F.sum("profit").alias("shared_profit"),
        F.max("session_profit").alias("session_profit"),
    )
    window_totals = fragments.groupBy(*window_keys).agg(
        F.sum("profit").alias("window_profit")
    )
    return attributed.join(window_totals, window_keys).select(
        *attributed.columns, "window_profit"
    )
