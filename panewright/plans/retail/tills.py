"""Reports that identify tills sending late or incorrectly timestamped sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from panewright.functions.clock import (
    ARRIVAL_COL,
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
)
from panewright.operators import combiners
from panewright.operators.transforms import drop_null_rows
from panewright.operators.windows import Session, is_too_late, window_aggregate
from panewright.plans.retail.sales import (
    STORE_WINDOW,
    prepare_archived_sales,
    count_and_profit,
)
from panewright.sources.tables import STORE_HISTORY
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

# A delay of at least this long indicates a clock reset rather than a backlog.
CLOCK_RESET_THRESHOLD_SECONDS = 30 * DAY


def till_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with missing, future, clock-reset or late event times per store and hour.

    `least_delay_seconds` estimates clock skew, since network latency can only increase the delay.
    It is negative for a clock that runs ahead.
    """
    sales = drop_null_rows(STORE_HISTORY.load(spark, data_dir), "store_id")
    delay = micros_between("event_ts", ARRIVAL_COL)
    is_clock_reset = delay >= CLOCK_RESET_THRESHOLD_SECONDS * MICROS_PER_SECOND
    return sales.groupBy(
        "store_id", floor_time(ARRIVAL_COL, HOUR).alias("window_start")
    ).agg(
        count("*").alias("n_rows"),
        count_if(isnull("event_ts")).alias("n_undated"),
        count_if(delay < 0).alias("n_ahead"),
        count_if(is_clock_reset).alias("n_reset"),
        count_if(is_too_late(STORE_WINDOW, "event_ts", 0) & ~is_clock_reset).alias(
            "n_late"
        ),
        (F.min(delay) / MICROS_PER_SECOND).alias("least_delay_seconds"),
    )


def store_backlog_flushes(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    min_delay: int = 60,
    gap: int = 10,
    min_rows: int = 5,
) -> DataFrame:
    """Report backlog flushes from reconnecting stores and the event-time range each one covers.

    A flush is a session of at least `min_rows` sales, each delayed by at least `min_delay` seconds.
    The session closes after `gap` seconds without a delayed sale.
    """
    job = Job(spark, data_dir, options)
    delay = micros_between("event_ts", ARRIVAL_COL)
    sales = prepare_archived_sales(job.read(STORE_HISTORY), "store_id", "event_ts")
    delayed_sales = sales.where(
        (delay >= min_delay * MICROS_PER_SECOND)
        & (delay < CLOCK_RESET_THRESHOLD_SECONDS * MICROS_PER_SECOND)
    )
    measures = {
        **count_and_profit(),
        "first_sale_ts": combiners.least("event_ts"),
        "last_sale_ts": combiners.greatest("event_ts"),
    }
    session = Session(gap)
    flushes = window_aggregate(
        job.watermarked(delayed_sales, session.closing()),
        ["store_id"],
        session,
        measures,
    )
    return job.publish(flushes.where(col("n_rows") >= min_rows))
