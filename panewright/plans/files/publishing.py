"""Convert exported files into message feeds that the live jobs can consume."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL
from panewright.sources import records
from panewright.sources.text_files import (
    FILES_BY_FEED,
    STORE_FILES,
    split_numbered_lines,
)
from panewright.streaming.job import Job
from panewright.streaming.options import BATCH_OPTIONS, RunOptions


def publish_files(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = BATCH_OPTIONS,
    feeds: Sequence[str] = tuple(FILES_BY_FEED),
) -> DataFrame:
    """Publish each line of the sales and battle files as a message, skipping sales file headers.

    The arrival time is the event time for sales and the file modification time for other lines.
    `seq` is a 62-bit hash of the file name plus the line number, so it is deterministic and
    preserves order within a file. The output can be used as the data directory of any live job.
    """
    job = Job(spark, data_dir, options)
    seq = shiftrightunsigned(xxhash64("file_name"), 2) + col("line_number")

    def publish_feed(feed: str) -> DataFrame:
        files = FILES_BY_FEED[feed]
        table = f"{feed}_messages.parquet"
        arrival_ts = col("modified")
        lines = split_numbered_lines(job.load(files)).where(
            col("line_number") > int(files.has_header)
        )
        if files is STORE_FILES:
            lines = records.parse_sale_lines(lines)
            arrival_ts = coalesce("event_ts", arrival_ts)
        messages = lines.select(
            seq.alias(SEQ_COL), arrival_ts.alias(ARRIVAL_COL), "value"
        )
        job.add_table(table, messages)
        return job.read_table(table, like=messages).select(lit(feed).alias("feed"), "*")

    return reduce(DataFrame.unionByName, map(publish_feed, feeds))
