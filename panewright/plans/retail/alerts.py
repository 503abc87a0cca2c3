"""Store alerts for sustained losses, inactivity and profit outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lit, try_multiply, unix_micros

from panewright.functions.clock import ARRIVAL_COL, add_seconds, floor_time
from panewright.functions.general import evaluate_once, median_of
from panewright.operators import combiners
from panewright.operators.windows import (
    ClosingTimes,
    Session,
    chainable_window_aggregate,
    window_aggregate,
)
from panewright.plans.retail.archive import tumbling_window
from panewright.plans.retail.sales import CITIES, STORE_WINDOW, read_live_sales
from panewright.streaming.job import DrainTarget, Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions


def loss_streak_alerts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
    min_windows: int = 3,
) -> DataFrame:
    """Emit an alert when a store has negative profit in at least `min_windows` consecutive windows.

    Streaks are found by sessionising loss windows with a gap just wide enough to merge adjacent ones.
    """
    job = Job(spark, data_dir, options)
    streak_session = Session(STORE_WINDOW.size + 1)
    window_end = STORE_WINDOW.last_end(ARRIVAL_COL)
    sales = job.watermarked(
        read_live_sales(job, cities),
        ClosingTimes(window_end, add_seconds(window_end, streak_session.gap)),
    )
    profit_measure = {"profit": combiners.total("profit")}
    loss_windows = chainable_window_aggregate(
        sales, ["store_id"], STORE_WINDOW, profit_measure
    ).where(col("profit") < 0)
    measures = {"n_windows": combiners.count(), **profit_measure}
    streaks = window_aggregate(loss_windows, ["store_id"], streak_session, measures)
    streak_start = floor_time("window_start", STORE_WINDOW.size)
    return job.publish(
        streaks.where(col("n_windows") >= min_windows).select(
            "store_id",
            streak_start.alias("streak_start"),
            add_seconds(streak_start, col("n_windows") * STORE_WINDOW.size).alias(
                "streak_end"
            ),
            *measures,
        )
    )


def store_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    silence: int = 120,
) -> DataFrame:
    """Emit an alert once a store is inactive for `silence` seconds, without waiting for it to resume.

    Sales from other stores or heartbeats advance the watermark. End of input does not count as
    inactivity: alerts timestamped after the stream's last sale are suppressed.
    """
    job = Job(spark, data_dir, options)
    activity_session = Session(silence)
    sales = job.watermarked(
        read_live_sales(job), activity_session.closing(), DrainTarget.LAST_ARRIVAL
    )
    alerts = window_aggregate(
        sales, ["store_id"], activity_session, {"n_rows": combiners.count()}
    ).select(
        "store_id",
        add_seconds("window_end", -silence).alias("last_seen_ts"),
        col("window_end").alias("alert_ts"),
    )

    def filter_due_alerts(candidates: DataFrame) -> DataFrame:
        if not sales.isStreaming:
            return candidates.where(
                col("alert_ts") <= candidates.select(F.max("last_seen_ts")).scalar()
            )
        # A drain's watermark stops at the millisecond after the last sale, not at the sale itself.
        input_end_us = job.end_of_input()
        return (
            candidates
            if input_end_us is None
            else candidates.where(unix_micros("alert_ts") <= input_end_us)
        )

    return job.publish(alerts, finish=filter_due_alerts)


def profit_spike_alerts(
    spark: SparkSession, data_dir: str, past_windows: int = 9, factor: int = 10
) -> DataFrame:
    """Return windows whose profit is an outlier relative to the store's rolling baseline.

    The baseline is the median and median absolute deviation (`spread`) of the previous
    `past_windows` non-empty windows, so one mis-scanned quantity does not mask later outliers.
    """
    window_spec = Window.partitionBy("store_id").orderBy("window_start")
    lagged_profits = {
        f"past_{i}": lag("profit", i).over(window_spec)
        for i in range(1, past_windows + 1)
    }
    median_profit = col("median_profit")
    mad = col("spread")
    abs_deviations = [F.abs(col(name) - median_profit) for name in lagged_profits]
    return (
        tumbling_window(spark, data_dir)
        .withColumns(lagged_profits)
        .where(isnotnull(f"past_{past_windows}"))
        .withColumn(
            "median_profit",
            evaluate_once(median_of([col(name) for name in lagged_profits])),
        )
        .withColumn("spread", evaluate_once(median_of(abs_deviations)))
        .where(mad > 0)
        .where(F.abs(col("profit") - median_profit) > try_multiply(mad, lit(factor)))
        .select("store_id", "window_start", "profit", "median_profit", "spread")
    )
