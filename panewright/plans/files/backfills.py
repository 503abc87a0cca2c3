"""Backfills from exported files. Set a directory in `RunOptions.sources` to read it directly."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from panewright.functions.clock import to_utc_date
from panewright.plans.game.battles import BATTLE_KEY
from panewright.plans.retail.profit import aggregate_labelled_profit
from panewright.plans.retail.sales import CITIES, count_and_profit
from panewright.session import small_file_packing
from panewright.sources import records
from panewright.sources.text_files import (
    BATTLE_FILES,
    FILES_BY_FEED,
    STORE_FILES,
    split_lines,
)
from panewright.streaming.job import Job
from panewright.streaming.options import (
    BATCH_OPTIONS,
    DEFAULT_OPTIONS,
    Mode,
    RunOptions,
)
from panewright.streaming.sinks import BatchFolder


def text_scan(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    feeds: Sequence[str] = tuple(FILES_BY_FEED),
) -> DataFrame:
    """Load sales and battle files into the `lines` table, skipping sales file headers."""
    job = Job(spark, data_dir, options)

    def write_lines(feed: str, batch: DataFrame, batch_id: int) -> None:
        files = FILES_BY_FEED[feed]
        if options.mode == Mode.LIVE:
            job.report_unreadable(files)
        lines = split_lines(
            files.blocks(batch, job.source(files)), skip_header=files.has_header
        )
        lines = lines.select(
            lit(feed).alias("feed"), "file_name", col("value").alias("line")
        )
        BatchFolder(job.folder / "lines" / feed).write(batch_id, lines)

    with small_file_packing(spark):
        for feed in feeds:
            job.add_sink(
                feed, job.read(FILES_BY_FEED[feed]), partial(write_lines, feed)
            )
        job.run()
    return BatchFolder(job.folder / "lines").read(
        "feed string, file_name string, line binary"
    )


def file_profit_backfill(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = BATCH_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Backfill product and store profit from sales files, windowed by event time.

    The `profit` table is partitioned by UTC date. Rerunning into the same output overwrites only
    the partitions covered by the input files.
    """
    job = Job(spark, data_dir, options)
    lines = split_lines(job.load(STORE_FILES), skip_header=True)
    sales = records.sales(lines, cities, options.strict)
    profit = aggregate_labelled_profit(sales, count_and_profit(), "event_ts")
    profit_with_day = profit.withColumn("day", to_utc_date("window_start"))
    writer = profit_with_day.write.partitionBy("day").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet((job.folder / "profit").uri, mode="overwrite")
    return job.read_table("profit", like=profit_with_day).drop("day")


def file_battle_scores(
    spark: SparkSession, data_dir: str, options: RunOptions = BATCH_OPTIONS
) -> DataFrame:
    """Write mean points per game, player, team and weapon from battle files to the `scores` table.

    The files have no timestamps, so all battles for a key are treated as one session.
    """
    job = Job(spark, data_dir, options)
    battles = records.scored_battles(
        split_lines(job.load(BATTLE_FILES)), options.strict
    )
    scores = battles.groupBy(*BATTLE_KEY).agg(
        count("*").alias("n_battles"), avg("points").alias("mean_points")
    )
    job.add_table("scores", scores)
    return job.read_table("scores", like=scores)
