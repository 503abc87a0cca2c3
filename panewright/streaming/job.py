"""Manage the sources, watermark, sinks and checkpoints of a job run.

The output folder of a run contains:

    results/      typed result rows
    messages/     one UTF-8 `value` per published message, for jobs that publish text
    stragglers/   late rows, if any, that arrived after the result they belong to was emitted
    checkpoints/  Spark checkpoints, state tables and heartbeats

The first three are Parquet, and another job can read each as a stream.
"""

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from enum import Enum, auto
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from panewright.functions.clock import ARRIVAL_COL, MICROS_PER_SECOND
from panewright.operators.windows import ClosingTimes
from panewright.session import (
    REQUIRED_SETTINGS,
    file_defaults,
    parallelism,
    starting_queries,
)
from panewright.sources.disorder import compute_watermark_delay
from panewright.sources.tables import Table
from panewright.storage import SharedPath, cached, resolve_output_folder
from panewright.streaming import checkpoint
from panewright.streaming.carry import MIN_TIMESTAMP, BatchState, BatchStateStore, Step
from panewright.streaming.options import (
    DEFAULT_OPTIONS,
    DEFAULT_WATERMARK_DELAY,
    Mode,
    RunOptions,
)
from panewright.streaming.sinks import BatchFolder, Publisher
from panewright.streaming.ticks import (
    IS_HEARTBEAT,
    HighWaterMark,
    with_heartbeats,
    drop_heartbeats,
)

logger = logging.getLogger(__name__)

# Micro-batch size per core when reading a backlog. This bounds the data cached and held in state.
BATCH_BYTES_PER_CORE = 2**30

# Spark's watermark has millisecond precision.
_MILLISECOND = 1000

_PROGRESS = "progress"


class UnreadableFilesError(ValueError):
    """Raised in strict mode when a source folder contains entries that Spark ignores."""


class DrainTarget(Enum):
    """How far a drain advances the watermark."""

    # Past the raw source's last window close. This is known up front, which saves two batches.
    FEED = auto()
    # Past the last window close of the job's rows, for close times that depend on a parsed field.
    ROWS = auto()
    # Only to the last arrival among the job's rows, so windows that close later stay open.
    LAST_ARRIVAL = auto()


class _FileSource(NamedTuple):
    table: Table
    path: SharedPath
    size: int


class Job:
    """Reads a job's sources, registers its sinks and runs them according to `options.mode`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self.folder = resolve_output_folder(spark, options.output)
        self._checkpoints = self.folder / "checkpoints"
        self._stragglers = BatchFolder(self.folder / "stragglers")
        self._ticks = HighWaterMark(self._checkpoints / "ticks")
        self._last_arrival = HighWaterMark(self._checkpoints / "last_arrival")
        self._last_close = HighWaterMark(self._checkpoints / "last_close")
        self._writers: dict[str, DataStreamWriter] = {}
        self._feeds: list[_FileSource] = []
        self._closing: ClosingTimes | None = None
        self._delay: int | None = None
        self._batch_bytes = BATCH_BYTES_PER_CORE * parallelism(spark)
        self._reads_all_at_once = options.files_per_batch is None
        self._drain_to = DrainTarget.FEED
        self._input_has_ended = False

    def load(self, table: Table) -> DataFrame:
        """Read a table as a batch DataFrame."""
        source = self.source(table)
        if isinstance(source, DataFrame):
            return source
        self.report_unreadable(table)
        return table.read(self.spark, source)

    def read(self, table: Table) -> DataFrame:
        """Read a source as a stream, or as a batch DataFrame in batch mode."""
        spark = self.spark
        options = self.options
        source = self.source(table)
        is_batch = options.mode == Mode.BATCH
        if options.connector and table.name not in options.sources:
            self._reads_all_at_once = False
            return table.connect(
                spark.read if is_batch else spark.readStream, options.connector
            )
        if is_batch or isinstance(source, DataFrame):
            self._reads_all_at_once = False
            return self.load(table)
        self.report_unreadable(table)
        path = SharedPath(spark, source)
        self._feeds.append(file_source := _FileSource(table, path, path.size()))
        self._reads_all_at_once &= file_source.size <= self._batch_bytes
        return table.read_stream(
            spark, source, options.files_per_batch, self._batch_bytes
        )

    def report_unreadable(self, table: Table) -> None:
        """Warn about input files that Spark ignores, or raise in strict mode."""
        if entries := table.unreadable(SharedPath(self.spark, self.source(table))):
            message = f"Spark does not read names that begin with _ or .: {', '.join(entries)}"
            if self.options.strict:
                raise UnreadableFilesError(message)
            logger.warning(message)

    def source(self, table: Table) -> str | DataFrame:
        """Resolve a table to its source path or DataFrame."""
        sources = self.options.sources
        return (
            sources[table.name] if table.name in sources else table.path(self.data_dir)
        )

    def watermarked(
        self,
        df: DataFrame,
        closing_times: ClosingTimes,
        drain_to: DrainTarget = DrainTarget.FEED,
    ) -> DataFrame:
        """Add a watermark on `arrival_ts` that the job's heartbeats also advance.

        `closing_times` describes the downstream windows in terms of the raw source's columns.
        """
        if not df.isStreaming:
            return df
        df = self._with_ticks(df, closing_times, drain_to)
        return drop_heartbeats(
            df.withWatermark(ARRIVAL_COL, f"{self._watermark_delay()} seconds")
        )

    def end_of_input(self) -> int | None:
        """Return the last arrival time in microseconds, or None until a drain has read all input."""
        return self._last_arrival.value() if self._input_has_ended else None

    def drains_in_first_batch(self) -> bool:
        """Check whether this is a first run that drains its files in a single micro-batch."""
        is_first_run = not (self._checkpoints / "results").exists()
        is_single_batch = bool(self._feeds) and self._reads_all_at_once
        return self.options.mode == Mode.DRAIN and is_first_run and is_single_batch

    def add_table(self, name: str, df: DataFrame) -> None:
        """Append `df` to the Parquet table `name` in the output folder, exactly once."""
        path = (self.folder / name).uri
        if df.isStreaming:
            self._writers[name] = df.writeStream.format("parquet").option("path", path)
        else:
            df.write.parquet(path)

    def read_table(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table `name` from the output folder, using the schema of `like`."""
        (self.folder / name).make_folder()
        return self.spark.read.schema(like.schema.toDDL()).parquet(
            (self.folder / name).uri
        )

    def add_sink(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `write_batch` with each micro-batch and its ID. The callback must be idempotent."""
        # Batch and streaming runs both write batch 0, and each would mistake the other's for its own.
        batch_marker = self._checkpoints / f"{name}-batch-run"
        stream_checkpoint = self._checkpoints / name
        if batch_marker.exists() or (stream_checkpoint.exists() and not df.isStreaming):
            raise FileExistsError(
                f"{self.folder.uri} has been used, and only streams can resume"
            )
        if df.isStreaming:
            self._writers[name] = df.writeStream.foreachBatch(write_batch)
        else:
            write_batch(df, 0)
            batch_marker.make_folder()

    def run(self) -> None:
        """Run the registered streaming tables and sinks. In live mode, block until stopped."""
        should_drain = self.options.mode == Mode.DRAIN and self._closing
        precomputed_close = MIN_TIMESTAMP
        if (
            should_drain
            and self._drain_to == DrainTarget.FEED
            and self._reads_all_at_once
        ):
            close_time = unix_micros(self._closing.last).alias("close")
            close_dfs = (
                self.load(source.table).select(close_time).dropna()
                for source in self._feeds
            )
            if (
                latest := reduce(DataFrame.union, close_dfs)
                .orderBy(desc("close"))
                .first()
            ):
                self._tick_past(precomputed_close := latest.close)
        self._run_queries()
        high_water_mark = (
            self._last_arrival
            if self._drain_to == DrainTarget.LAST_ARRIVAL
            else self._last_close
        )
        if (
            should_drain
            and (target := high_water_mark.value()) is not None
            and target > precomputed_close
        ):
            self._tick_past(target)
            self._input_has_ended = True
            self._run_queries()

    def publish(
        self,
        df: DataFrame,
        message: Column | None = None,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Run the job with `df` as its output and return all results published so far.

        `finish` is applied to each micro-batch before it is written. All keys of a fixed window
        close in the same micro-batch, so `finish` can safely rank or compare them.
        """
        publisher = Publisher(self.folder, message, self.options.second_sink)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._set_aside(batch_id, self._dropped_rows(batch_id))
            if not finish:
                publisher.write(batch_df, batch_id)
                return
            with cached(batch_df):
                publisher.write(finish(batch_df), batch_id)

        self.add_sink("results", df, write_batch)
        self.run()
        return publisher.results(lambda: finish(self.no_rows(df)) if finish else df)

    def publish_steps(
        self,
        df: DataFrame,
        step: Step,
        closing_times: ClosingTimes,
        message: Column | None = None,
        drain_to: DrainTarget = DrainTarget.FEED,
        by_arrival: bool = False,
    ) -> DataFrame:
        """Like `publish`, but `step` computes the results from new rows and state tables.

        Set `by_arrival` for arrival-time windows, so an initial drain can skip the full source scan
        that finds the last window close.
        """
        if not df.isStreaming:
            with cached(df), BatchState(df.count()) as state:
                return self.publish(step(df, state), message)
        publisher = Publisher(self.folder, message, self.options.second_sink)
        store = BatchStateStore(BatchFolder(self._checkpoints / "carry"))
        is_single_batch = (
            by_arrival and drain_to == DrainTarget.FEED and self.drains_in_first_batch()
        )
        # List files before the stream starts, so the drain never advances past an unread file.
        source_dfs = (
            [self.load(source.table) for source in self._feeds]
            if is_single_batch
            else []
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            delay = self._watermark_delay() * MICROS_PER_SECOND
            with cached(batch_df), store.open(
                batch_df, batch_id, closing_times.last, delay
            ) as state:
                if is_single_batch and batch_id == 0:
                    self._close_windows(state, source_dfs)
                results_df = step(
                    batch_df.where(~col(IS_HEARTBEAT)).drop(IS_HEARTBEAT), state
                )
                store.save(batch_id, state)
                self._set_aside(batch_id, state.stragglers)
                publisher.write(results_df, batch_id)

        self.add_sink(
            "results", self._with_ticks(df, closing_times, drain_to), write_batch
        )
        if is_single_batch:
            self._run_queries()
        if not is_single_batch or has_open_windows(self.folder):
            self.run()
        return publisher.results(lambda: step(self.no_rows(df), BatchState(n_rows=0)))

    def split(
        self,
        df: DataFrame,
        build_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Run the job, append each micro-batch's `build_tables` outputs, and return those tables.

        `df` is computed once for all tables. Each table is partitioned by whichever `partition_by`
        columns it contains.
        """
        templates = build_tables(self.no_rows(df))
        folders = {
            name: BatchFolder(
                self.folder / name, [c for c in partition_by if c in template.columns]
            )
            for name, template in templates.items()
        }

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for name, table_df in build_tables(batch_df).items():
                    folders[name].write(batch_id, table_df)

        self.add_sink("tables", df, write_batch)
        self.run()
        return {
            name: folders[name].read(template.schema.toDDL())
            for name, template in templates.items()
        }

    def no_rows(self, like: DataFrame) -> DataFrame:
        """Return an empty batch DataFrame with the schema of `like`."""
        row = lit(None).cast(like.schema).alias("row")
        return self.spark.range(0).select(row).select("row.*")

    def _with_ticks(
        self, df: DataFrame, closing_times: ClosingTimes, drain_to: DrainTarget
    ) -> DataFrame:
        """Add heartbeats to `df` and observe each micro-batch's latest arrival and close times."""
        self._closing, self._drain_to = closing_times, drain_to
        max_arrival, max_close = (
            unix_micros(F.max(ts)) for ts in (ARRIVAL_COL, closing_times.last)
        )
        name = f"{_PROGRESS}-{uuid.uuid4().hex}"
        observed_df = df.observe(
            name, max_arrival.alias("arrival"), max_close.alias("close")
        )
        return with_heartbeats(observed_df, self._ticks)

    def _close_windows(self, state: BatchState, source_dfs: list[DataFrame]) -> None:
        """Advance the watermark past the last window close, for a batch containing all input."""
        if state.n_rows:
            # Only rows that arrived after the job's own can close later. The scan skips the rest.
            last_arrival = (
                state.after.watermark + self._watermark_delay() * MICROS_PER_SECOND
            )
            is_later = col(ARRIVAL_COL) > timestamp_micros(lit(last_arrival))
            source_dfs = [df.where(is_later) for df in source_dfs]
        close_time = unix_micros(self._closing.last).alias("close")
        close_df = reduce(
            DataFrame.union, (df.select(close_time).dropna() for df in source_dfs)
        )
        latest = close_df.orderBy(desc("close")).first()
        if latest or state.n_rows:
            watermark = (
                latest.close if latest else state.after.last_close
            ) + _MILLISECOND
            state.after = state.after._replace(watermark=watermark)
            self._ticks.note(watermark)

    def _tick_past(self, timestamp: int) -> None:
        watermark = timestamp + _MILLISECOND
        self._ticks.note(
            watermark, tick=watermark + self._watermark_delay() * MICROS_PER_SECOND
        )

    def _watermark_delay(self) -> int:
        """Return the watermark delay in seconds. Reading files in several batches may increase it."""
        if self._delay is None:
            rate_limited_sources = [] if self._reads_all_at_once else self._feeds
            delays = (
                compute_watermark_delay(self.load(source.table))
                for source in rate_limited_sources
            )
            self._delay = max(
                [self.options.max_disorder or DEFAULT_WATERMARK_DELAY, *delays]
            )
        return self._delay

    def _dropped_rows(self, batch_id: int) -> list[DataFrame]:
        """Return the rows in a micro-batch's files for which Spark has already closed a window."""
        if not (self._closing and self._feeds):
            return []
        checkpoint_dir = self._checkpoints / "results"
        watermark = timestamp_micros(
            lit(checkpoint.read_late_event_watermark(checkpoint_dir, batch_id))
        )
        # The first predicate is redundant, but pushing it down lets the scan skip whole row groups.
        is_late = (col(ARRIVAL_COL) <= watermark) & (self._closing.first <= watermark)
        paths = checkpoint.list_input_files(checkpoint_dir, batch_id)
        return [
            self.spark.read.schema(source.table.schema)
            .parquet(*source_paths)
            .where(is_late)
            for source in self._feeds
            if (source_paths := source.path.patterns_within(paths))
        ]

    def _set_aside(self, batch_id: int, late_dfs: list[DataFrame]) -> None:
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        if (
            late_dfs
            and self._stragglers.write(batch_id, reduce(union, late_dfs)) is not None
        ):
            logger.warning(
                "rows came too late; see %s", self._stragglers.batch(batch_id).uri
            )

    def _run_queries(
        self, required_settings: Mapping[str, str] = REQUIRED_SETTINGS
    ) -> None:
        """Run one query per streaming sink from its checkpoint. If one fails, all are stopped."""
        queries = []
        first_batch_bytes = sum(
            min(source.size, self._batch_bytes) for source in self._feeds
        )
        n_partitions = self._min_partitions(first_batch_bytes)
        with file_defaults(self._checkpoints):
            try:
                with starting_queries(
                    self.spark, required_settings, first_batch_bytes, n_partitions
                ):
                    queries.extend(map(self._start, self._writers))
                self._watch(queries)
            finally:
                for query in queries:
                    query.stop()

    def _min_partitions(self, batch_bytes: int) -> int:
        """Return the minimum partition count for this batch size, regardless of session config."""
        return 1

    def _start(self, name: str) -> StreamingQuery:
        writer = self._writers[name].option(
            "checkpointLocation", (self._checkpoints / name).uri
        )
        if self.options.mode == Mode.LIVE:
            return writer.trigger(
                processingTime=f"{self.options.poll_seconds} seconds"
            ).start()
        return writer.trigger(availableNow=True).start()

    def _watch(self, queries: list[StreamingQuery]) -> None:
        """Wait for all queries to terminate, tracking progress and sending heartbeats when idle."""
        last_batch_ids = dict.fromkeys(queries, -1)
        last_input_time = time.monotonic()
        while last_batch_ids:
            for query, last_batch_id in list(last_batch_ids.items()):
                terminated = query.awaitTermination(max(self.options.poll_seconds, 1))
                for progress in query.recentProgress:
                    if progress.numInputRows and progress.batchId > last_batch_id:
                        last_batch_ids[query] = progress.batchId
                        last_input_time = (
                            time.monotonic()
                            if self._follow(progress)
                            else last_input_time
                        )
                if terminated:
                    del last_batch_ids[query]
                elif self.options.heartbeat and _is_idle(query):
                    self._beat(
                        round((time.monotonic() - last_input_time) * MICROS_PER_SECOND)
                    )

    def _follow(self, progress: StreamingQueryProgress) -> bool:
        """Record a micro-batch's progress and return whether it had rows other than heartbeats."""
        logger.info("batch %d read %d rows", progress.batchId, progress.numInputRows)
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            offsets = [
                (source.startOffset, source.endOffset) for source in progress.sources
            ]
            logger.warning(
                "%d rows or sums between %s found their window closed",
                n_dropped,
                offsets,
            )
        metrics = [
            row
            for name, row in progress.observedMetrics.items()
            if name.startswith(_PROGRESS)
        ]
        for arrival, close_time in metrics:
            self._last_arrival.raise_to(arrival)
            self._last_close.raise_to(close_time)
        return any(arrival is not None for arrival, _ in metrics)

    def _beat(self, idle_micros: int) -> None:
        """Send a heartbeat that advances the watermark by the idle time, until all windows close."""
        last_arrival = self._last_arrival.value()
        last_close = self._last_close.value()
        if last_arrival is not None and last_close is not None:
            delay = self._watermark_delay() * MICROS_PER_SECOND
            watermark = min(
                last_arrival + idle_micros - delay, last_close + _MILLISECOND
            )
            self._ticks.raise_to(watermark, tick=watermark + delay)


def has_open_windows(output_dir: SharedPath) -> bool:
    """Check whether the last run in this output folder stopped before all its windows closed."""
    marks = (
        HighWaterMark(output_dir / "checkpoints" / name)
        for name in ("ticks", "last_close")
    )
    watermark, last_close = (mark.value() for mark in marks)
    return last_close is not None and (watermark is None or watermark <= last_close)


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
