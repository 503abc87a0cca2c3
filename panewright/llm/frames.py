"""DataFrame helpers shared by the corpus operators."""

import threading
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from panewright.session import overriding, parallelism, release_freed_memory
from panewright.storage import (
    StagingFolder,
    SharedPath,
    resolve_output_folder,
    get_shared_root,
)

MAX_BROADCAST_BYTES = 32 * 2**20

# Spark configs applied while materializing a table, unless already set on the session.
_SAVING_DEFAULTS = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch has several off-heap copies across the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}
_CHANGING_SETTINGS = threading.Lock()


def materialize(
    df: DataFrame,
    path: SharedPath | None = None,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it survives executor loss.

    The Spark configs in `defaults` apply during the write, unless already set on the session.
    """
    spark, defaults = df.sparkSession, {**_SAVING_DEFAULTS, **(defaults or {})}
    uri = (path or resolve_output_folder(spark)).uri
    with ExitStack() as stack:
        with _CHANGING_SETTINGS:
            unset_conf = {
                k: v for k, v in defaults.items() if spark.conf.get(k, None) is None
            }
            stack.enter_context(overriding(spark, unset_conf))
        df.write.parquet(uri)
    return spark.read.schema(df.schema).parquet(uri)


class Workspace:
    """Context manager that stores one call's intermediate tables and deletes them on exit.

    Memory used by their queries is also released, so it does not accumulate across calls.
    Each table is written by `materialize` with the Spark configs in `defaults`.
    """

    def __init__(self, spark: SparkSession, defaults: Mapping[str, str] | None = None):
        self._spark = spark
        self._folder = StagingFolder(get_shared_root(spark))
        self._defaults = defaults

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()
        release_freed_memory(self._spark)

    def save(self, df: DataFrame) -> DataFrame:
        return materialize(df, self._folder.path / uuid.uuid4().hex, self._defaults)


def hint_lookup_join(table: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Hint a materialized `table` as the hash join build side, to avoid sorting the other side.

    The table is broadcast if its measured size is small enough. Otherwise both sides are shuffled,
    and adaptive query execution splits skewed partitions.
    """
    return hint_join_by_size(
        table, table.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    )


def hint_join_by_size(table: DataFrame, max_bytes: int) -> DataFrame:
    """Apply the same hint as `hint_lookup_join`, given a known upper bound on the table size."""
    return table.hint(
        "broadcast" if max_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies documents despite null or reused ids. Duplicate rows share it."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns returned by `derive(value)`, computing `value` once per row."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
    row_bytes: Column | int = 64,
) -> DataFrame:
    """Left join `table`, matching `key` to its first column, and add the columns from `derive`.

    `derive` receives the matched row as a struct, or null if there is no match.
    """
    match_col = unique_column_name(df, "found")
    lookup_df = hint_lookup_join(table, row_bytes).select(struct("*").alias(match_col))
    joined_df = df.join(lookup_df, key == col(match_col)[table.columns[0]], "left")
    return joined_df.withColumns(dict(derive(col(match_col)))).drop(match_col)


def bounded_sample(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    """Sample the `size` rows with the smallest hash of `key`, for model fitting.

    Rows are pre-filtered by hash so that the total reaching the sort is only slightly above `size`.
    """
    normalized_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2.0**53
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return df.where(normalized_hash < fraction).orderBy(normalized_hash).limit(size)


def spread(df: DataFrame, *keys: Column | str, at_least: int = 1) -> DataFrame:
    """Repartition by `keys` to parallelize a step that is compute-heavy for its input size."""
    spark = df.sparkSession
    n_partitions = max(
        at_least,
        parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a loop."""
    return transform(array(value), lambda x: func(x))[0]
