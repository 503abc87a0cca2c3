"""Approximate aggregates from mergeable sketches of bounded size, regardless of product count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, grouping_id, inline, lit

from panewright.functions.clock import ARRIVAL_COL, HOUR, floor_time
from panewright.operators import combiners
from panewright.operators.transforms import drop_null_rows
from panewright.sources.tables import STORE_HISTORY
from panewright.streaming.job import Job
from panewright.streaming.options import BATCH_OPTIONS, RunOptions

# This many counters keeps the estimation error below 0.1% of the hourly sales count.
TRACKED_PRODUCTS = 5_000

# Given that error bound, a 0.9% threshold includes every product at 1% and none below 0.8%.
HOT_SHARE_THRESHOLD = 0.009
MAX_HOT_PRODUCTS = 125


def distinct_products_approx(
    spark: SparkSession, data_dir: str, options: RunOptions = BATCH_OPTIONS
) -> DataFrame:
    """Estimate the distinct products sold per store and hour, per store, per hour and overall.

    One sketch per store and hour is saved to `summaries`; all estimates derive from that table.
    """
    job = Job(spark, data_dir, options)
    sales = drop_null_rows(job.load(STORE_HISTORY), "store_id").where(
        col("product_id") != ""
    )
    distinct_products = combiners.approx_distinct("product_id")
    measures = {"n_rows": combiners.count(), "n_products": distinct_products}
    summaries = sales.groupBy(
        "store_id", floor_time(ARRIVAL_COL, HOUR).alias("window_start")
    ).agg(*combiners.partial_aggregates(measures))
    job.add_table("summaries", summaries)
    grain = lit(["store_hour", "store", "hour", "all"])[grouping_id().cast("int")]
    return (
        job.read_table("summaries", like=summaries)
        .cube("store_id", "window_start")
        .agg(grain.alias("grain"), *combiners.merge_aggregates(measures))
        .select("grain", "store_id", "window_start", *combiners.finished(measures))
    )


def hot_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 1% of an hour's sales, using a frequent-items sketch."""
    sales = drop_null_rows(STORE_HISTORY.load(spark, data_dir), "product_id")
    top_k = call_function(
        "approx_top_k", col("product_id"), lit(MAX_HOT_PRODUCTS), lit(TRACKED_PRODUCTS)
    )
    exploded_top_k = inline("leaders").alias("product_id", "estimated_rows")
    return (
        sales.groupBy(floor_time(ARRIVAL_COL, HOUR).alias("window_start"))
        .agg(count("*").alias("window_rows"), top_k.alias("leaders"))
        .select("window_start", exploded_top_k, "window_rows")
        .where(col("estimated_rows") >= HOT_SHARE_THRESHOLD * col("window_rows"))
    )
