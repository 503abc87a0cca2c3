"""Store profit from typed sales records under each emission policy, with one row per pane."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panewright.functions.clock import ARRIVAL_COL
from panewright.operators.panes import accumulating, discarding
from panewright.operators.triggers import Trigger
from panewright.operators.windows import Sliding
from panewright.plans.retail.sales import (
    STORE_SLIDING_WINDOW,
    STORE_WINDOW,
    prepare_archived_sales,
    select_pane_input,
)
from panewright.plans.retail.triggered_profit import (
    COUNT_OR_DELAY,
    EARLY_AND_LATE,
    ONCE_AFTER_DELAY,
)
from panewright.sources.tables import STORE_HISTORY
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import emit_panes
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions


def emit_once_after_delay(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Emit store profit once per window, covering the ten seconds from its first sale."""
    return _aggregate_store_panes(Job(spark, data_dir, options), ONCE_AFTER_DELAY)


def emit_early(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    delay: int = 10,
) -> DataFrame:
    """Emit incremental store profit within `delay` seconds of each sale's arrival."""
    return _aggregate_store_panes(Job(spark, data_dir, options), Trigger(delay=delay))


def emit_on_count(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    count: int = 5,
) -> DataFrame:
    """Emit incremental store profit after every `count` sales, with no timer."""
    return _aggregate_store_panes(Job(spark, data_dir, options), Trigger(count=count))


def emit_count_or_delay(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    count: int = 5,
    delay: int = 10,
) -> DataFrame:
    """Emit incremental store profit after `count` sales or `delay` seconds, whichever is first."""
    return _aggregate_store_panes(Job(spark, data_dir, options), Trigger(count, delay))


def emit_count_and_delay(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    count: int = 5,
    delay: int = 10,
) -> DataFrame:
    """Emit only after both `count` sales and `delay` seconds, to throttle high-volume stores."""
    return _aggregate_store_panes(
        Job(spark, data_dir, options), Trigger(count, delay, require_both=True)
    )


def sliding_early_panes(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Emit cumulative store profit per sliding window every five sales or ten seconds."""
    job = Job(spark, data_dir, options)
    return _aggregate_store_panes(
        job, COUNT_OR_DELAY, accumulating, STORE_SLIDING_WINDOW
    )


def emit_late(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    lateness: int = 120,
) -> DataFrame:
    """Emit early, on-time and late profit increments per store and event-time window."""
    return _aggregate_store_panes(
        Job(spark, data_dir, options), EARLY_AND_LATE, lateness=lateness
    )


def late_profit_corrections(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    lateness: int = 120,
) -> DataFrame:
    """Emit store profit at window close, then late-data corrections with the old and new totals."""

    def format_corrections(panes: DataFrame, total_col: str) -> DataFrame:
        previous_total = when(
            col("pane_index") > 0, col("running_total") - col("total")
        )
        return accumulating(
            panes.withColumn(f"replaced_{total_col}", previous_total), total_col
        )

    job = Job(spark, data_dir, options)
    return _aggregate_store_panes(
        job, Trigger(late_count=2), format_corrections, lateness=lateness
    )


def _aggregate_store_panes(
    job: Job,
    trigger: Trigger,
    format_panes: Callable[[DataFrame, str], DataFrame] = discarding,
    window: Sliding = STORE_WINDOW,
    lateness: int | None = None,
) -> DataFrame:
    """Publish store profit panes, using event time if `lateness` is set, else arrival time."""
    time_col = ARRIVAL_COL if lateness is None else "event_ts"

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        panes = emit_panes(
            batch_df,
            state,
            ["store_id"],
            window,
            trigger,
            "profit",
            time_col,
            lateness or 0,
        )
        return format_panes(panes, "profit")

    sales = prepare_archived_sales(job.read(STORE_HISTORY), "store_id", time_col)
    closing_times = window.closing(time_col, lateness or 0)
    return job.publish_steps(
        select_pane_input(sales, "store_id", time_col), process_batch, closing_times
    )
