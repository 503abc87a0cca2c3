"""Run modes and options for streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame

from panewright.sources.tables import Connector
from panewright.streaming.sinks import Sink, console

# Watermark delays in seconds: how long results wait for out-of-order messages.
DEFAULT_WATERMARK_DELAY = 20
LOW_LATENCY_WATERMARK_DELAY = 2


class Mode(StrEnum):
    """Execution mode, which determines when a job terminates."""

    # Stream all available input, then close every open window. A restart resumes after them.
    DRAIN = "drain"
    # Stream all available input and stop. Open windows stay in the checkpoint for the next run.
    CATCH_UP = "catch-up"
    # Stream until the job is stopped.
    LIVE = "live"
    # Compute the same results in one batch, without checkpoint or state.
    BATCH = "batch"


@dataclass(frozen=True)
class RunOptions:
    """Settings shared by all jobs.

    Attributes:
        output: Folder for results, messages and checkpoints. Reusing a folder resumes the job.
            By default each run gets a new folder under `spark.checkpoint.dir`.
        mode: See `Mode`.
        sources: Overrides tables in the data folder, by name, with a path or a DataFrame.
        connector: Supplies the job's input feed, unless `sources` overrides it.
        strict: Fail on a malformed line or an unreadable file instead of skipping it.
        max_disorder: Watermark delay: seconds a message may lag the latest one read so far.
            Results are delayed that long. Increased as needed for the files present at startup.
        files_per_batch: Maximum files per micro-batch. Defaults to one gigabyte of files per core,
            or an eighth of that for processing-time jobs.
        poll_seconds: Interval between the micro-batches of a live job.
        heartbeat: Keep advancing a live job's clock in real time while its input is idle.
        second_sink: Additional sink that receives each batch of published messages at least once.

    If `max_disorder` or `heartbeat` is None, the job chooses its own default.
    """

    output: str | None = None
    mode: Mode = Mode.DRAIN
    sources: Mapping[str, str | DataFrame] = field(default_factory=dict)
    connector: Connector | None = None
    strict: bool = False
    max_disorder: int | None = None
    files_per_batch: int | None = None
    poll_seconds: int = 1
    heartbeat: bool | None = None
    second_sink: Sink | None = console

    def __post_init__(self):
        Mode(self.mode)
        if self.max_disorder is not None and self.max_disorder < 1:
            raise ValueError(
                "max_disorder must be at least 1, or tied arrivals could be split"
            )
        if self.heartbeat and self.mode != Mode.LIVE:
            raise ValueError("a heartbeat needs a live job")

    def prompt(self) -> Self:
        """Return a copy with low-latency defaults for unset options, to emit early panes sooner."""
        heartbeat = self.mode == Mode.LIVE if self.heartbeat is None else self.heartbeat
        return replace(
            self,
            max_disorder=self.max_disorder or LOW_LATENCY_WATERMARK_DELAY,
            heartbeat=heartbeat,
        )


DEFAULT_OPTIONS = RunOptions()
BATCH_OPTIONS = RunOptions(mode=Mode.BATCH)
