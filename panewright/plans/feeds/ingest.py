"""Jobs that ingest the raw feeds into typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL, to_utc_date
from panewright.functions.lines import clean_line
from panewright.functions.scoring import sale_profit
from panewright.sources import records
from panewright.sources.tables import BATTLE_MESSAGES, STORE_MESSAGES
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions


def clean_messages(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Tail a feed and decode each message into a readable `line`, or null if it is invalid UTF-8.

    To monitor another job's output, point `store_messages` at its `messages` directory.
    """
    job = Job(spark, data_dir, options)
    lines = job.read(STORE_MESSAGES).select(
        SEQ_COL, ARRIVAL_COL, clean_line(col("value")).alias("line")
    )
    return job.publish(lines, message=col("line"))


def parse_sales(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Ingest the sales feed into a typed table with profit, and quarantine malformed messages.

    Returns one row per message, with either its parsed fields or a `reject_reason`.
    """
    job = Job(spark, data_dir, options)
    return _ingest(
        job, records.parse_sale_lines(job.read(STORE_MESSAGES)), profit=sale_profit()
    )


def parse_game(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Ingest the battle feed into a typed table, and quarantine malformed messages.

    Returns one row per message, with either its parsed fields or a `reject_reason`.
    """
    job = Job(spark, data_dir, options)
    return _ingest(
        job, records.parse_lines(job.read(BATTLE_MESSAGES), records.BATTLE_LAYOUT)
    )


def _ingest(job: Job, parsed: DataFrame, **derived_cols: Column) -> DataFrame:
    """Append valid records to `accepted` and malformed messages to `quarantine`.

    `accepted` is partitioned by UTC arrival date, and `quarantine` keeps the raw bytes.
    """

    def split_batch(batch: DataFrame) -> dict[str, DataFrame]:
        valid = records.well_formed(batch, job.options.strict)
        rejected = batch.where(isnotnull("reject_reason"))
        return {
            "accepted": valid.withColumns(
                {**derived_cols, "arrival_day": to_utc_date(ARRIVAL_COL)}
            ),
            "quarantine": rejected.select(
                SEQ_COL, ARRIVAL_COL, "value", "reject_reason"
            ),
        }

    accepted, rejected = job.split(
        parsed, split_batch, partition_by=["arrival_day"]
    ).values()
    return accepted.unionByName(rejected, allowMissingColumns=True).drop(
        "arrival_day", "value"
    )
