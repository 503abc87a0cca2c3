"""Product and store profit from the live stream, with early triggers on the store windows.

The first three jobs differ only in the store window trigger. Product sessions always fire once,
when they close. Store panes use discarding mode, so consumers must sum them.

To emit panes promptly, these jobs wait only two seconds for out-of-order messages, and in live
mode their clock keeps advancing while the source is idle. `RunOptions` can override both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from panewright.functions.clock import ARRIVAL_COL
from panewright.functions.messages import format_result
from panewright.operators.panes import discarding
from panewright.operators.triggers import Trigger
from panewright.plans.retail.profit import labelled_closing, union_labelled
from panewright.plans.retail.sales import (
    CITIES,
    PRODUCT_SESSION,
    STORE_LABEL,
    STORE_WINDOW,
    count_and_profit,
    read_live_sales,
    select_pane_input,
)
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import emit_closed_sessions, emit_panes
from panewright.streaming.job import DrainTarget, Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions
from panewright.streaming.wall_clock import WallClockJob
from panewright.streaming.wall_clock_panes import WallClockTrigger

ONCE_AFTER_DELAY = Trigger(delay=10, once=True)
EARLY_AND_LATE = Trigger(delay=10, late_count=2)
COUNT_OR_DELAY = Trigger(count=5, delay=10)


def profit_delay_trigger(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Fire each store window once, ten seconds after its first sale, and drop later sales."""
    job = Job(spark, data_dir, options.prompt())
    return publish_triggered_profit(job, ONCE_AFTER_DELAY, cities)


def profit_early_late_trigger(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
    time_col: str = ARRIVAL_COL,
    lateness: int = 0,
) -> DataFrame:
    """Fire store windows ten seconds after each pane's first sale, and emit the rest on close.

    With `time_col="event_ts"` and a positive `lateness`, a late pane fires every two late sales.
    """
    job = Job(spark, data_dir, options.prompt())
    return publish_triggered_profit(job, EARLY_AND_LATE, cities, time_col, lateness)


def profit_composite_trigger(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Fire store windows after five sales or ten seconds, whichever comes first."""
    return publish_triggered_profit(
        Job(spark, data_dir, options.prompt()), COUNT_OR_DELAY, cities
    )


def wall_clock_profit(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
    count: int = COUNT_OR_DELAY.count,
    delay: int = COUNT_OR_DELAY.delay,
) -> DataFrame:
    """Publish store profit increments after `count` sales or `delay` seconds of wall-clock time.

    Pane membership depends on processing time. Every pane is written to `results`; the returned
    DataFrame holds each window's totals and its counts of full and partial panes.
    """

    def to_increments(panes: DataFrame) -> DataFrame:
        return discarding(panes, "profit").drop("pane_index")

    job = WallClockJob(
        spark, data_dir, options, WallClockTrigger(count, delay, memory=None)
    )
    message = format_result("store_id", "profit", lit(STORE_LABEL))
    sales = read_live_sales(job, cities)
    panes = job.publish_panes(
        sales, ["store_id"], STORE_WINDOW, "profit", to_increments, message
    )
    return panes.groupBy("store_id", "window_start", "window_end").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("profit").alias("profit"),
        count_if(col("n_rows") == count).alias("n_full_panes"),
        count_if(col("n_rows") < count).alias("n_short_panes"),
    )


def publish_triggered_profit(
    job: Job,
    trigger: Trigger,
    cities: Sequence[str] = CITIES,
    time_col: str = ARRIVAL_COL,
    lateness: int = 0,
) -> DataFrame:
    """Publish product and store profit with `trigger`, parsing each message once for both."""

    def process_batch(sales: DataFrame, state: BatchState) -> DataFrame:
        store_sales = sales.drop("product_id")
        panes = emit_panes(
            store_sales,
            state,
            ["store_id"],
            STORE_WINDOW,
            trigger,
            "profit",
            time_col,
            lateness,
        )
        sessions = emit_closed_sessions(
            sales,
            state,
            ["product_id"],
            PRODUCT_SESSION,
            count_and_profit(),
            time_col,
            lateness,
        )
        return union_labelled(_as_single_pane(sessions), discarding(panes, "profit"))

    sales = select_pane_input(
        read_live_sales(job, cities), "store_id", "product_id", time_col
    )
    message = format_result("result_key", "profit", "label")
    drain_to = DrainTarget.FEED if time_col == ARRIVAL_COL else DrainTarget.ROWS
    return job.publish_steps(
        sales, process_batch, labelled_closing(time_col, lateness), message, drain_to
    )


def _as_single_pane(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "product_id",
        "window_start",
        "window_end",
        lit(0).cast("long").alias("pane_index"),
        lit("close").alias("fire_reason"),
        col("window_end").alias("fire_ts"),
        "n_rows",
        "profit",
    )
