"""Arrival delay analysis and allowed lateness tuning for sales windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from panewright.functions.clock import (
    ARRIVAL_COL,
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    micros_between,
)
from panewright.operators.joins import null_safe_join
from panewright.operators.running import running_sums
from panewright.operators.transforms import fan_out, drop_null_rows
from panewright.operators.windows import Tumbling
from panewright.plans.retail.sales import (
    STORE_WINDOW,
    prepare_archived_sales,
    read_live_sales,
)
from panewright.sources.tables import STORE_HISTORY
from panewright.storage import cached, load_or_build
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

DELAY_PERCENTILES = (50, 90, 99)

# The rank error of `percentile_approx` is at most the row count divided by this value.
PERCENTILE_ACCURACY = 5_000


def required_lateness() -> Column:
    """Return the minimum allowed lateness, in whole seconds, needed to avoid dropping a sale."""
    lateness_us = micros_between(STORE_WINDOW.last_end("event_ts"), ARRIVAL_COL)
    return greatest(floor_div(lateness_us, MICROS_PER_SECOND) + 1, lit(0))


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    choices: Sequence[int] = (0, 10, 30, 120, 600, 3600),
) -> DataFrame:
    """Compute dropped sales, dropped profit and incomplete windows for each lateness threshold.

    The thresholds in `choices` are evaluated as separate columns to avoid exploding the sales rows.
    """
    sales = prepare_archived_sales(
        STORE_HISTORY.load(spark, data_dir), "store_id", "event_ts"
    )
    choices, min_lateness = sorted(set(choices)), col("needed")
    window_stats = (
        sales.withColumn("needed", required_lateness())
        .groupBy("store_id", STORE_WINDOW.last_end("event_ts"))
        .agg(
            count_if(min_lateness == 0).alias("on_time"),
            count_if(min_lateness > 0).alias("late"),
            *(count_if(min_lateness > c).alias(f"dropped_{c}") for c in choices),
            *(
                F.sum(when(min_lateness > c, col("profit"))).alias(f"profit_{c}")
                for c in choices
            ),
        )
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    threshold_metrics = [
        struct(
            lit(c).alias("lateness_seconds"),
            sum_or_zero("on_time").alias("n_on_time"),
            (sum_or_zero("late") - sum_or_zero(f"dropped_{c}")).alias("n_late_kept"),
            sum_or_zero(f"dropped_{c}").alias("n_dropped"),
            sum_or_zero(f"profit_{c}").alias("dropped_profit"),
            count(f"profit_{c}").alias("n_windows_short"),
        )
        for c in choices
    ]
    return window_stats.agg(array(*threshold_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish approximate median and tail arrival delay per city and five-minute window."""
    job = Job(spark, data_dir, options)
    window = Tumbling(5 * MINUTE)
    sales = job.watermarked(
        drop_null_rows(read_live_sales(job), "event_ts"), window.closing()
    )
    delay_us = micros_between("event_ts", ARRIVAL_COL)
    quantiles = [percentile / 100 for percentile in DELAY_PERCENTILES]
    window_stats = sales.groupBy("store_location", window.bounds(ARRIVAL_COL)).agg(
        count("*").alias("n_rows"),
        percentile_approx(delay_us, quantiles, PERCENTILE_ACCURACY).alias("delays"),
        F.max(delay_us).alias("max_delay_us"),
    )
    return job.publish(
        window_stats.select(
            "store_location",
            col("window.start").alias("window_start"),
            "n_rows",
            *(
                get("delays", i).alias(f"p{p}_delay_us")
                for i, p in enumerate(DELAY_PERCENTILES)
            ),
            "max_delay_us",
        )
    )


def count_by_required_lateness(sales: DataFrame) -> DataFrame:
    """Count sales by `store_id` and required lateness (`needed`)."""
    valid_sales = drop_null_rows(sales, "store_id", "event_ts")
    return valid_sales.groupBy("store_id", required_lateness().alias("needed")).count()


def fit_allowed_lateness(
    lateness_counts: DataFrame, percent_kept: int, min_rows: int
) -> DataFrame:
    """Compute the minimum allowed lateness that retains `percent_kept` percent of sales per store.

    Stores with fewer than `min_rows` sales are omitted. The row with a null `store_id` holds the
    global value across all stores.
    """
    store_key = {"store_id": col("store_id")}
    global_key = {"store_id": lit(None)}
    histograms = (
        fan_out(lateness_counts, ["needed", "count"], store_key, global_key)
        .groupBy("store_id", "needed")
        .agg(F.sum("count").alias("count"))
    )
    day_bucket = floor_div(col("needed"), DAY)
    cumulative_counts = running_sums(
        histograms, ["store_id"], ["needed"], day_bucket, {"kept": col("count")}
    )
    total_counts = histograms.groupBy("store_id").agg(F.sum("count").alias("size"))
    return (
        null_safe_join(cumulative_counts, total_counts, ["store_id"])
        .where(isnull("store_id") | (col("size") >= min_rows))
        .where(col("kept") * 100 >= col("size") * percent_kept)
        .groupBy("store_id")
        .agg(F.min("needed").alias("lateness_seconds"))
    )


def adaptive_lateness(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    percent_kept: int = 95,
    min_rows: int = 50,
) -> DataFrame:
    """Fit each store's allowed lateness on the archive and count the live sales that exceed it.

    The thresholds are saved as `lateness` in the output folder and reused on restart. Each
    micro-batch publishes its own counts; the totals across batches are returned.
    """
    job = Job(spark, data_dir, options)
    with cached(count_by_required_lateness(job.load(STORE_HISTORY))) as archived_counts:
        thresholds = load_or_build(
            job.folder / "lateness",
            lambda: fit_allowed_lateness(archived_counts, percent_kept, min_rows),
        )
    global_row = thresholds.where(isnull("store_id")).first()
    allowed_lateness = coalesce(
        "lateness_seconds", lit(global_row.lateness_seconds if global_row else 0)
    )
    threshold_cols = {
        "lateness_seconds": allowed_lateness,
        "own_value": isnotnull("lateness_seconds"),
    }

    def count_dropped_sales(batch_df: DataFrame) -> DataFrame:
        dropped_count = when(
            col("needed") > col("lateness_seconds"), col("count")
        ).otherwise(0)
        lateness_counts = (
            count_by_required_lateness(batch_df)
            .join(thresholds, "store_id", "left")
            .withColumns(threshold_cols)
        )
        return lateness_counts.groupBy("store_id", *threshold_cols).agg(
            F.sum("count").alias("n_rows"), F.sum(dropped_count).alias("n_dropped")
        )

    batch_counts = job.publish(
        read_live_sales(job).select(ARRIVAL_COL, "store_id", "event_ts"),
        finish=count_dropped_sales,
    )
    return batch_counts.groupBy("store_id", *threshold_cols).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_dropped").alias("n_dropped")
    )
