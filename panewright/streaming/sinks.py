"""Output sinks for micro-batch results."""

import fcntl
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from panewright.storage import StagingFolder, SharedPath

Sink = Callable[[DataFrame], None]


def console(messages: DataFrame) -> None:
    """Print each message untruncated, one per line, directly from the executors.

    Spark forwards task output to the executor's stderr, which is the terminal in local mode and
    the executor log on a cluster.
    """

    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = "".join(f"{message}\n" for message in batch[0].to_pylist())
            # Tasks on an executor share one pipe, so lock it to keep long writes from interleaving.
            fcntl.lockf(sys.stderr, fcntl.LOCK_EX)
            try:
                with open(sys.stderr.fileno(), "wb", closefd=False) as pipe:
                    pipe.write(lines.encode())
            finally:
                fcntl.lockf(sys.stderr, fcntl.LOCK_UN)
        yield from ()

    messages.mapInArrow(print_batches, messages.schema).write.format("noop").mode(
        "append"
    ).save()


def connector(format_name: str, options: Mapping[str, str]) -> Sink:
    """Return a sink that appends messages via any Spark connector, such as `kafka` or `text`."""
    return (
        lambda messages: messages.write.format(format_name)
        .options(**options)
        .mode("append")
        .save()
    )


class BatchFolder:
    """A folder with one subfolder per micro-batch, which gives `foreachBatch` exactly-once output.

    Each batch is written to a hidden staging folder and then renamed, so readers never see partial
    output and replaying a batch after a crash is idempotent. Like a streaming checkpoint, this
    requires a file system with atomic renames.

    With `partition_by`, batch folders use Hive-style names so Spark discovers nested partitions.
    """

    def __init__(self, path: SharedPath, partition_by: Sequence[str] = ()):
        self.path = path
        self._partition_by = list(partition_by)
        self._prefix = "batch=" if partition_by else "batch-"
        self._written: dict[int, StagingFolder] = {}

    def batch_ids(self) -> list[int]:
        names = (name for name in self.path.names() if name.startswith(self._prefix))
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    def batch(self, batch_id: int) -> SharedPath:
        return self.path / f"{self._prefix}{batch_id:010d}"

    @contextmanager
    def writing(self, batch_id: int) -> Iterator[StagingFolder]:
        """Yield a staging folder, then commit it unless it was discarded or the batch exists."""
        staging = StagingFolder(self.path)
        yield staging
        if self.batch(batch_id).exists():
            staging.discard()
        elif staging.path.exists():
            staging.publish(self.batch(batch_id))
            self._written[batch_id] = staging

    def write(self, batch_id: int, df: DataFrame) -> DataFrame | None:
        """Write `df` as a batch and return the stored copy. An empty batch leaves no folder.

        A replayed batch is still recomputed, because evaluating it is what commits its state.
        """
        observed_df = df.observe(
            observation := Observation(), count(lit(1)).alias("n_rows")
        )
        with self.writing(batch_id) as staging:
            observed_df.write.parquet(staging.path.uri, partitionBy=self._partition_by)
            if not observation.get.get("n_rows"):
                staging.discard()
        return (
            self.read(df.schema, [batch_id]) if self.batch(batch_id).exists() else None
        )

    def read(
        self, schema: StructType | str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all batches if `batch_ids` is None."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        read_options = {
            "basePath": self.path.uri,
            "recursiveFileLookup": not self._partition_by,
        }
        self.path.make_folder()
        folders = [self.path] if batch_ids is None else map(self.batch, batch_ids)
        reader = self.path.spark.read.schema(schema).options(**read_options)
        return reader.parquet(*(folder.uri for folder in folders)).select(*schema.names)

    def forget_before(self, batch_id: int) -> None:
        """Delete this run's batches older than `batch_id`. Batches from other runs are retained."""
        for old_id in [old_id for old_id in self._written if old_id < batch_id]:
            self._written.pop(old_id).discard()


class Publisher:
    """Writes each micro-batch as typed `results`, as text `messages` and to a secondary sink.

    The batch is computed once; downstream sinks read the stored copy. Without a `message`
    expression, only the results are written.
    """

    def __init__(
        self, output: SharedPath, message: Column | None, second_sink: Sink | None
    ):
        self._results = BatchFolder(output / "results")
        self._messages = BatchFolder(output / "messages")
        self._message = message
        self._second_sink = second_sink
        self._schema: StructType | None = None

    def write(self, results_df: DataFrame, batch_id: int) -> None:
        stored_df = self._results.write(batch_id, results_df)
        self._schema = results_df.schema
        if stored_df is not None and self._message is not None:
            messages = self._messages.write(
                batch_id, stored_df.select(self._message.alias("value"))
            )
            if messages is not None and self._second_sink:
                self._second_sink(messages)

    def results(self, get_template_df: Callable[[], DataFrame]) -> DataFrame:
        """Read all results so far. `get_template_df` supplies the schema if this run wrote none."""
        return self._results.read((self._schema or get_template_df().schema).toDDL())


def read_published_messages(output: SharedPath) -> DataFrame:
    """Read all messages published to a job's output folder so far, as a `value` column."""
    return BatchFolder(output / "messages").read("value string")
