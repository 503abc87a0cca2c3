"""SparkSession creation and configuration for streaming jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from panewright.storage import SharedPath

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Controls whether Spark runs no-data micro-batches to close windows and fire expired timers.
NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# These settings affect results, so they override the session config for streaming queries.
REQUIRED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    NO_DATA_BATCHES_KEY: "true",
}

STATE_DEFAULTS = {
    # Store state on disk so that a backlog with many open windows does not exhaust the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions locally so that a hot key shuffles partial sessions instead of raw rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A mounted file system has atomic renames, and Hadoop already maintains checksums for it. Spark's
# generic implementations of both would spawn several processes per checkpoint file.
POSIX_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# With Spark's default open cost of 4 MB, small files produce many nearly empty tasks and as many
# output files. This lower cost packs up to about a thousand files into a default-sized partition.
SMALL_FILE_DEFAULTS = {"spark.sql.files.openCostInBytes": "128k"}

# With dynamic allocation, a cluster may have very few cores when a job starts.
MIN_ON_DEMAND_TASKS = 200
INPUT_BYTES_PER_PARTITION = 64 * 2**20

_START_LOCK = threading.Lock()


def build_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """A session for one job. Master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    return builder.config(map=dict(settings)).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return max(cores, MIN_ON_DEMAND_TASKS) if dynamic_allocation else cores


def estimate_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Return a partition count that fully utilizes the cluster and keeps partitions small."""
    return max(parallelism(spark), input_bytes // INPUT_BYTES_PER_PARTITION)


def release_freed_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Compiling the code that plans and runs many queries briefly allocates hundreds of megabytes.
    The C allocator retains that memory, which counts towards the container's limit. This is a
    no-op on JVMs that do not support the `System.trim_native_heap` command.
    """
    jvm = spark._jvm
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The class of `mbean_server` is inaccessible, so look up the method on its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = jvm.java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    )
    with suppress(Py4JError):
        invoke_method.invoke(mbean_server, arguments.toArray())


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous session config on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def file_defaults(checkpoint: SharedPath) -> AbstractContextManager[None]:
    """Apply faster file I/O defaults. A running query's sources read them from the live session."""
    spark = checkpoint.spark
    defaults = {
        # Without this, each micro-batch launches one listing task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
        **(POSIX_CHECKPOINT_DEFAULTS if checkpoint.is_posix() else {}),
    }
    return overriding(spark, _get_unset_defaults(spark, defaults))


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack many small files into each task, up to the session's maximum partition size."""
    return overriding(spark, _get_unset_defaults(spark, SMALL_FILE_DEFAULTS))


@contextmanager
def starting_queries(
    spark: SparkSession,
    required: Mapping[str, str],
    batch_bytes: int,
    min_partitions: int = 0,
) -> Iterator[None]:
    """Apply the settings that a query copies at startup, holding a lock for thread safety.

    `batch_bytes` is the estimated size of the first micro-batch. The query uses at least
    `min_partitions` shuffle partitions, even if the session is configured with fewer.
    """
    # Adaptive execution cannot resize state partitions, and each costs a commit per micro-batch.
    with _START_LOCK:
        num_partitions = int(
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or estimate_partition_count(spark, batch_bytes)
        )
        shuffle_settings = {
            _SHUFFLE_PARTITIONS_KEY: str(max(num_partitions, min_partitions))
        }
        with overriding(
            spark,
            {
                **_get_unset_defaults(spark, STATE_DEFAULTS),
                **shuffle_settings,
                **required,
            },
        ):
            yield


def _get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
