"""Windowed profit from the live sales stream, published once when each window closes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, inline, lit, struct

from panewright.functions.clock import (
    ARRIVAL_COL,
    HOUR,
    MINUTE,
    SEQ_COL,
    add_seconds,
    floor_time,
)
from panewright.functions.deliveries import seq_range
from panewright.functions.messages import format_result
from panewright.operators import combiners
from panewright.operators.combiners import Measures
from panewright.operators.windows import (
    ClosingTimes,
    Tumbling,
    transfer_watermark,
    multi_window_aggregate,
    chainable_window_aggregate,
    window_aggregate,
)
from panewright.plans.retail.sales import (
    CITIES,
    PRODUCT_LABEL,
    PRODUCT_SESSION,
    STORE_LABEL,
    STORE_SLIDING_WINDOW,
    STORE_WINDOW,
    count_and_profit,
    read_live_sales,
)
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

ROLLUP_SECONDS = (STORE_WINDOW.size, 5 * MINUTE, HOUR)


def row_profit(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Publish row-level profit so that aggregates can be traced back to individual sales."""
    job = Job(spark, data_dir, options)
    columns = [
        SEQ_COL,
        ARRIVAL_COL,
        "store_id",
        "store_location",
        "product_id",
        "profit",
    ]
    return job.publish(read_live_sales(job, cities).select(*columns))


def store_profit_tumbling(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Publish store profit per 20-second tumbling window, as messages like `('SH-1', -35)`."""
    job = Job(spark, data_dir, options)
    sales = job.watermarked(read_live_sales(job, cities), STORE_WINDOW.closing())
    profit = window_aggregate(sales, ["store_id"], STORE_WINDOW, _profit())
    results = profit.withColumn("message", format_result("store_id", "profit"))
    return job.publish(results, message=col("message"))


def store_profit_sliding(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Publish store profit over a 30-second window that slides every 10 seconds."""
    job = Job(spark, data_dir, options)
    sales = job.watermarked(
        read_live_sales(job, cities), STORE_SLIDING_WINDOW.closing()
    )
    profit = window_aggregate(sales, ["store_id"], STORE_SLIDING_WINDOW, _profit())
    return job.publish(profit, message=format_result("store_id", "profit"))


def product_and_store_profit(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Publish labelled profit per product session and per store window, from one sales stream."""
    job = Job(spark, data_dir, options)
    sales = job.watermarked(read_live_sales(job, cities), labelled_closing())
    results = aggregate_labelled_profit(sales, _profit())
    return job.publish(results, message=format_result("result_key", "profit", "label"))


def store_profit_deduplicated(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Publish store profit per 20-second window, deduplicating redelivered messages.

    Deduplication state persists across micro-batches and restarts until the window closes.
    """
    job = Job(spark, data_dir, options)
    sales = job.watermarked(read_live_sales(job, cities), STORE_WINDOW.closing())
    deduplicated = sales.groupBy(STORE_WINDOW.bounds(ARRIVAL_COL), seq_range()).agg(
        collect_set(struct(SEQ_COL, ARRIVAL_COL, "store_id", "profit")).alias(
            "messages"
        )
    )

    def aggregate_messages(closed_windows: DataFrame) -> DataFrame:
        messages = closed_windows.select(inline("messages"))
        measures = {"n_messages": combiners.count(), **_profit()}
        return window_aggregate(messages, ["store_id"], STORE_WINDOW, measures)

    return job.publish(deduplicated, finish=aggregate_messages)


def profit_rollup(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Roll up 20-second store profit into five-minute and hourly windows, within one stream.

    `mean_profit` is the average per sale; `peak_profit` is the maximum over the 20-second windows.
    """
    job = Job(spark, data_dir, options)
    closing_times = ClosingTimes.of_all(
        *(Tumbling(size).closing() for size in ROLLUP_SECONDS)
    )
    sales = job.watermarked(read_live_sales(job, cities), closing_times)
    base_windows = chainable_window_aggregate(
        sales, ["store_id"], STORE_WINDOW, count_and_profit()
    )
    exploded = base_windows.withColumn(
        "size_seconds", explode(lit(list(ROLLUP_SECONDS)))
    )
    size = col("size_seconds")
    rollups = (
        transfer_watermark(
            exploded, "window_end", add_seconds(floor_time(ARRIVAL_COL, size), size)
        )
        .groupBy("store_id", "size_seconds", "window_end")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("profit").alias("profit"),
            F.max("profit").alias("peak_profit"),
        )
    )
    return job.publish(
        rollups.select(
            "store_id",
            "size_seconds",
            add_seconds("window_end", -size).alias("window_start"),
            "window_end",
            "n_rows",
            "profit",
            (col("profit") / col("n_rows")).alias("mean_profit"),
            "peak_profit",
        )
    )


def aggregate_labelled_profit(
    sales: DataFrame, measures: Measures, time_col: str = ARRIVAL_COL
) -> DataFrame:
    """Aggregate `measures` per product session and per store window into one labelled DataFrame."""
    branches = {
        PRODUCT_LABEL: ("product_id", PRODUCT_SESSION),
        STORE_LABEL: ("store_id", STORE_WINDOW),
    }
    return multi_window_aggregate(sales, branches, measures, time_col)


def labelled_closing(time_col: str = ARRIVAL_COL, lateness: int = 0) -> ClosingTimes:
    """Return the closing times of a sale's product session and store window."""
    return ClosingTimes.of_all(
        *(w.closing(time_col, lateness) for w in (PRODUCT_SESSION, STORE_WINDOW))
    )


def union_labelled(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Union product and store results, adding `label` and renaming each key to `result_key`."""

    def add_label(results: DataFrame, label: str, key_col: str) -> DataFrame:
        other_cols = results.drop(key_col).columns
        return results.select(
            lit(label).alias("label"), col(key_col).alias("result_key"), *other_cols
        )

    return add_label(products, PRODUCT_LABEL, "product_id").unionByName(
        add_label(stores, STORE_LABEL, "store_id")
    )


def _profit() -> Measures:
    return {"profit": combiners.total("profit")}
