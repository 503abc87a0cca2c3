"""Job runner for panes triggered by processing time (wall clock)."""

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from panewright.functions.clock import MICROS_PER_SECOND
from panewright.operators.windows import Sliding
from panewright.session import NO_DATA_BATCHES_KEY, REQUIRED_SETTINGS, parallelism
from panewright.storage import cached
from panewright.streaming.job import Job
from panewright.streaming.options import Mode, RunOptions
from panewright.streaming.sinks import Publisher
from panewright.streaming.wall_clock_panes import (
    EVICTED,
    WallClockTrigger,
    wall_clock_panes,
)

# Disable no-data micro-batches, which Spark would run indefinitely while timers are pending.
_STOP_WITH_INPUT = {**REQUIRED_SETTINGS, NO_DATA_BATCHES_KEY: "false"}

# Cap the input per partition: PySpark buffers all panes fired by a partition's timers in one list,
# and during a backlog that is one pane for every open window.
FEED_BYTES_PER_PARTITION = 4 * 2**20

# A checkpoint fixes the partition count, so a larger backlog takes more micro-batches instead.
_PARTITIONS_PER_CORE = 32


class WallClockJob(Job):
    """A job that drains by waiting for processing-time timers instead of advancing a watermark."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        options: RunOptions,
        trigger: WallClockTrigger,
    ):
        if options.mode == Mode.BATCH:
            raise ValueError("wall-clock timers need a stream")
        super().__init__(spark, data_dir, options)
        self.trigger = trigger
        self._batch_bytes = (
            FEED_BYTES_PER_PARTITION * _PARTITIONS_PER_CORE * parallelism(spark)
        )

    def publish_panes(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        window: Sliding,
        value: str | None,
        build_report: Callable[[DataFrame], DataFrame],
        message: Column,
    ) -> DataFrame:
        """Run the job, publish `build_report` of its `wall_clock_panes`, and return all results.

        Late aggregates for a window whose state has been evicted go to the late-data output.
        """
        rows = self.watermarked(rows, window.closing())
        panes_df = wall_clock_panes(rows, keys, window, self.trigger, value)
        publisher = Publisher(self.folder, message, self.options.second_sink)
        is_evicted = col("fire_reason") == EVICTED

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self._set_aside(batch_id, [batch_df.where(is_evicted)])
                publisher.write(build_report(batch_df.where(~is_evicted)), batch_id)

        self.add_sink("results", panes_df, write_batch)
        self.run()
        return publisher.results(lambda: build_report(panes_df))

    def run(self) -> None:
        if self.options.mode == Mode.LIVE:
            self._run_queries()
            return
        self._run_queries(_STOP_WITH_INPUT)
        last_close = self._last_close.value()
        if self.options.mode == Mode.DRAIN and last_close is not None:
            seconds_to_close = (
                max(last_close / MICROS_PER_SECOND - time.time(), 0)
                + self.trigger.grace
            )
            time.sleep(min(seconds_to_close, self.trigger.delay))
            # Emit a heartbeat to trigger one more micro-batch, in which the timers fire.
            self._ticks.note(last_close + 1, tick=self._last_arrival.value())
            self._run_queries(_STOP_WITH_INPUT)

    def _min_partitions(self, batch_bytes: int) -> int:
        return math.ceil(batch_bytes / FEED_BYTES_PER_PARTITION)
