"""Health metrics for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    octet_length,
    size,
)

from panewright.functions.clock import ARRIVAL_COL, MINUTE, SEQ_COL
from panewright.functions.deliveries import seq_range
from panewright.operators.windows import Tumbling
from panewright.sources import records
from panewright.sources.tables import BATTLE_MESSAGES, STORE_MESSAGES, Table
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

WELL_FORMED = "well_formed"
HEALTH_WINDOW = Tumbling(MINUTE)


def feed_health(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Report volume, redeliveries and malformed messages by reason, per feed and minute."""
    job = Job(spark, data_dir, options)
    store_feed = _read_feed_deliveries(
        job, "store", STORE_MESSAGES, records.SALE_LAYOUT
    )
    battle_feed = _read_feed_deliveries(
        job, "battle", BATTLE_MESSAGES, records.BATTLE_LAYOUT
    )
    outcomes = (*records.REJECT_REASONS, WELL_FORMED)
    metrics = {
        "n_rows": count("*"),
        "n_redelivered": count("*") - size(collect_set(SEQ_COL)),
        "n_bytes": F.sum("length"),
        **{f"n_{outcome}": count_if(col("outcome") == outcome) for outcome in outcomes},
    }
    partial_metrics = (
        store_feed.unionByName(battle_feed)
        .groupBy("feed", HEALTH_WINDOW.bounds(ARRIVAL_COL), seq_range())
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )

    def merge_partials(closed_windows: DataFrame) -> DataFrame:
        by_minute = closed_windows.groupBy(
            "feed", col("window.start").alias("window_start")
        )
        return by_minute.agg(*(F.sum(name).alias(name) for name in metrics))

    return job.publish(partial_metrics, finish=merge_partials)


def _read_feed_deliveries(
    job: Job, feed: str, table: Table, layout: records.RecordLayout
) -> DataFrame:
    """Read and parse a feed with its own watermark, so the slower feed decides when windows close."""
    deliveries = records.parse_lines(job.read(table), layout).select(
        lit(feed).alias("feed"),
        SEQ_COL,
        ARRIVAL_COL,
        coalesce(octet_length("value"), lit(0)).alias("length"),
        coalesce("reject_reason", lit(WELL_FORMED)).alias("outcome"),
    )
    return job.watermarked(deliveries, HEALTH_WINDOW.closing())
