"""Utilities for accessing the cluster's shared file system using Spark's Hadoop configuration."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or folder accessible to all executors. Direct I/O is only for small control files."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def within_store(self) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._file_system.makeQualified(self._path).toUri().getPath().rstrip("/")

    def patterns_within(self, paths: Iterable[str]) -> list[str]:
        """Return the `paths` at or under this path, glob-escaped so Spark reads them literally."""
        statuses = self._file_system.globStatus(self._path) or []
        roots = tuple(
            f"{status.getPath().toUri().getPath().rstrip('/')}/" for status in statuses
        )
        matches = (
            p
            for p in paths
            if re.sub(r"^[^:/]+:(//[^/]*)?", "", f"{p}/").startswith(roots)
        )
        return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in matches]

    def hidden_entries(self) -> list[str]:
        """Recursively list the folders and non-empty files whose names start with `_` or `.`."""
        hidden, level = [], self
        while self._file_system.globStatus((level / "*")._path):
            entries = self._file_system.globStatus((level / "[_.]*")._path)
            hidden += [
                e.getPath().toString() for e in entries if e.isDirectory() or e.getLen()
            ]
            level /= "*"
        return hidden

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def is_posix(self) -> bool:
        """Check if the path is on a mounted file system rather than HDFS or an object store."""
        return self._file_system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size of the file or folder in bytes, or 0 if it does not exist."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_line(self) -> str:
        """Read the first line of a text file."""
        return self.read_lines()[0]

    def read_lines(self) -> list[str]:
        stream = self._file_system.open(self._path)
        try:
            return [line.decode() for line in stream.readAllBytes().splitlines()]
        finally:
            stream.close()

    def write_line(self, line: str) -> None:
        """Write one line of ASCII to a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.writeBytes(line + "\n")
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._path.getFileSystem(hadoop_conf)


class StagingFolder:
    """A hidden, uniquely named staging folder that is published atomically.

    The library only ever deletes staging folders, so it cannot remove data that existed before
    the run.
    """

    def __init__(self, parent: SharedPath):
        self.path = parent / f"_draft-{uuid.uuid4().hex}"

    def publish(self, target: SharedPath) -> None:
        self.path.rename(target)
        self.path = target

    def discard(self, subfolder: str | None = None) -> None:
        """Delete the folder, or only `subfolder` if given."""
        target = self.path / subfolder if subfolder else self.path
        target._file_system.delete(target._path, True)


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="panewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return SharedPath(spark, root)


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> SharedPath:
    """Return the `output` folder, defaulting to a unique path under the shared root."""
    return (
        SharedPath(spark, output)
        if output
        else get_shared_root(spark) / f"run-{uuid.uuid4().hex}"
    )


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to shared storage to avoid recomputing iterations after executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def load_or_build(path: SharedPath, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at `path`, first building and atomically publishing it if it is missing."""
    if not path.exists():
        staging = StagingFolder(SharedPath(path.spark, path.uri.rpartition("/")[0]))
        build().write.parquet(staging.path.uri)
        staging.publish(path)
    return path.spark.read.parquet(path.uri)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the `with` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def cached_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist only to the executors' local disks to support rows of any size."""
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()
