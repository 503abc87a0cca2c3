"""Reports on the sales archive for tuning session gaps, triggers and watermarks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from panewright.functions.clock import (
    ARRIVAL_COL,
    DAY,
    MICROS_PER_SECOND,
    SEQ_COL,
    add_seconds,
    floor_time,
    micros_between,
)
from panewright.operators import combiners
from panewright.operators.panes import pane_aggregate
from panewright.operators.running import earlier_maxima
from panewright.operators.sessions import build_session_fragments
from panewright.operators.skew import dealt, estimated_rows
from panewright.operators.transforms import fan_out, drop_null_rows
from panewright.plans.retail.sales import STORE_WINDOW, prepare_archived_sales
from panewright.plans.retail.triggered_profit import COUNT_OR_DELAY, EARLY_AND_LATE
from panewright.sources.tables import STORE_HISTORY
from panewright.storage import cut_lineage


def source_watermark(
    spark: SparkSession, data_dir: str, step: int = 10, delay: int = 10
) -> DataFrame:
    """Simulate an event-time watermark and count the sales that would arrive behind it.

    Arrival time is bucketed into steps of `step` seconds. A step's watermark is the maximum event
    time of all earlier steps minus `delay`. Event time is capped at arrival time, so a clock that
    runs ahead cannot advance the watermark prematurely.
    """
    sales = drop_null_rows(STORE_HISTORY.load(spark, data_dir), "event_ts")
    event_counts = sales.groupBy(
        floor_time(ARRIVAL_COL, step).alias("step_start"), "event_ts"
    ).agg(
        count("*").alias("count"),
        F.max(least("event_ts", ARRIVAL_COL)).alias("progress"),
    )
    event_counts = cut_lineage(event_counts)
    watermarks = earlier_maxima(
        event_counts.groupBy("step_start").agg(F.max("progress").alias("progress")),
        keys=[],
        order=["step_start"],
        stretch=floor_time("step_start", DAY),
        amounts={"watermark_ts": add_seconds("progress", -delay)},
    )

    def count_sales_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    watermark = col("watermark_ts")
    return (
        event_counts.join(watermarks, "step_start")
        .groupBy("step_start", "watermark_ts")
        .agg(
            F.sum("count").alias("n_rows"),
            count_sales_if(col("event_ts") < watermark).alias("n_behind"),
            count_sales_if(STORE_WINDOW.last_end("event_ts") <= watermark).alias(
                "n_expired"
            ),
        )
    )


def clock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store windows whose profit or row count differs between arrival and event time."""
    sales = prepare_archived_sales(
        STORE_HISTORY.load(spark, data_dir), "store_id", "event_ts"
    )
    time_domains = {"arrival": ARRIVAL_COL, "event": "event_ts"}
    windowed_sales = fan_out(
        sales,
        ["store_id", "profit"],
        *(
            {
                "clock": lit(domain),
                "window_start": floor_time(time_col, STORE_WINDOW.size),
            }
            for domain, time_col in time_domains.items()
        ),
    )
    aggregates = []
    for domain in time_domains:
        in_domain = col("clock") == domain
        aggregates.append(count_if(in_domain).alias(f"{domain}_rows"))
        aggregates.append(
            F.sum(when(in_domain, col("profit")).otherwise(0)).alias(f"{domain}_profit")
        )
    return (
        windowed_sales.groupBy("store_id", "window_start")
        .agg(*aggregates)
        .withColumn("difference", col("arrival_profit") - col("event_profit"))
        .where((col("difference") != 0) | (col("arrival_rows") != col("event_rows")))
    )


def session_gap_sweep(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = (1, 3, 10, 30, 100)
) -> DataFrame:
    """Compute the count, size and duration of product sessions for each gap in `gaps`.

    Fragments built at the smallest gap are reused, so all gaps share one shuffle and sort.
    Metrics are computed at each session's last fragment, so no task holds a table of sessions.
    """
    sales = drop_null_rows(STORE_HISTORY.load(spark, data_dir), "product_id")
    fragments = build_session_fragments(
        sales, ["product_id"], min(gaps), {"n_rows": combiners.count()}
    )
    by_product = Window.partitionBy("product_id").orderBy("first_ts")
    running_window = by_product.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fragments = dealt(fragments, ["product_id"], estimated_rows(sales)).withColumns(
        {
            "pause_before": micros_between(lag("last_ts").over(by_product), "first_ts"),
            "pause_after": micros_between("last_ts", lead("first_ts").over(by_product)),
            "running_rows": F.sum("n_rows").over(running_window),
        }
    )

    def compute_session_metrics(gap: int) -> Column:
        def is_session_boundary(gap_col: str) -> Column:
            return isnull(gap_col) | (col(gap_col) >= gap * MICROS_PER_SECOND)

        def get_start_value(monotonic_expr: Column) -> Column:
            return F.max(
                when(is_session_boundary("pause_before"), monotonic_expr)
            ).over(running_window)

        n_rows = col("running_rows") - get_start_value(
            col("running_rows") - col("n_rows")
        )
        duration = (
            micros_between(get_start_value(col("first_ts")), "last_ts")
            + gap * MICROS_PER_SECOND
        ) / MICROS_PER_SECOND
        metrics = struct(n_rows.alias("n_rows"), duration.alias("seconds"))
        return when(is_session_boundary("pause_after"), metrics).alias(f"at_{gap}")

    gaps = sorted(set(gaps))
    metrics_by_gap = fan_out(
        fragments.select(*map(compute_session_metrics, gaps)),
        [],
        *({"gap_seconds": lit(gap), "session": col(f"at_{gap}")} for gap in gaps),
    )
    sessions = drop_null_rows(metrics_by_gap, "session").select(
        "gap_seconds", "session.*"
    )
    return sessions.groupBy("gap_seconds").agg(
        count("*").alias("n_sessions"),
        count_if(col("n_rows") == 1).alias("n_single"),
        F.max("n_rows").alias("max_rows"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def trigger_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare emitted panes, dropped sales and mean latency per store for four trigger policies.

    `once` and `on_close` are derived from the `early` panes, so only two pane aggregations run.
    """
    window_offset = micros_between(
        floor_time(ARRIVAL_COL, STORE_WINDOW.size), ARRIVAL_COL
    )
    sales = drop_null_rows(STORE_HISTORY.load(spark, data_dir), "store_id").select(
        SEQ_COL, ARRIVAL_COL, "store_id", window_offset.alias("into_window")
    )
    early_panes, count_or_delay_panes = (
        pane_aggregate(sales, ["store_id"], STORE_WINDOW, trigger, "into_window")
        for trigger in (EARLY_AND_LATE, COUNT_OR_DELAY)
    )
    always = lit(True)
    is_first_pane = col("pane_index") == 0

    def build_policy_cols(
        name: str, sent: Column, reported: Column, fire_ts_col: str
    ) -> dict[str, Column]:
        total_latency = col("n_rows") * micros_between(
            "window_start", fire_ts_col
        ) - col("total")
        return {
            "policy": lit(name),
            "sent": sent,
            "waited": when(reported, total_latency / MICROS_PER_SECOND),
        }

    passthrough_cols = ["store_id", "n_rows"]
    outcomes = fan_out(
        early_panes,
        passthrough_cols,
        build_policy_cols(
            "on_close", sent=is_first_pane, reported=always, fire_ts_col="window_end"
        ),
        build_policy_cols("early", sent=always, reported=always, fire_ts_col="fire_ts"),
        build_policy_cols(
            "once", sent=is_first_pane, reported=is_first_pane, fire_ts_col="fire_ts"
        ),
    )
    count_or_delay_cols = build_policy_cols(
        "count_or_delay", sent=always, reported=always, fire_ts_col="fire_ts"
    )
    outcomes = outcomes.unionByName(
        fan_out(count_or_delay_panes, passthrough_cols, count_or_delay_cols)
    )
    n_reported = F.sum(when(isnotnull("waited"), col("n_rows")))
    return outcomes.groupBy("store_id", "policy").agg(
        count_if("sent").alias("n_panes"),
        n_reported.alias("n_reported"),
        (F.sum("n_rows") - n_reported).alias("n_lost"),
        (F.sum("waited") / n_reported).alias("mean_wait_seconds"),
    )
