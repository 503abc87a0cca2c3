"""Helpers for detecting and mitigating data skew."""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from panewright.operators import combiners
from panewright.operators.combiners import Measures
from panewright.operators.joins import null_safe_join
from panewright.session import parallelism
from panewright.storage import SharedPath

# One task sorts this many rows within seconds, so a smaller group is never worth splitting.
MIN_CROWDED_ROWS = 1_000_000

# Splitting costs 3-4x the work, so it only pays off above that multiple of the mean rows per core.
FAIR_SHARES = 4

# Target number of rows per task when sorting or aggregating a large input.
ROWS_PER_TASK = 500_000

_BUCKETS = 2**16

# Low estimate of the on-disk row size; few tables use fewer bytes per row.
_STORED_ROW_BYTES = 12
_MEASURED_FILES = 64


def estimated_rows(rows: DataFrame) -> int:
    """Estimate the row count of a batch's input files from the mean size of a sample of them."""
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _MEASURED_FILES + 1]
    sampled_bytes = sum(
        SharedPath(rows.sparkSession, unquote(uri)).size() for uri in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1) // _STORED_ROW_BYTES


def dealt(rows: DataFrame, keys: Sequence[Column | str], n_rows: int) -> DataFrame:
    """Repartition by `keys`, using the estimated `n_rows` to keep the partition size bounded.

    Adaptive query execution (AQE) coalesces partitions, but splits none for a sort or aggregation.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    cores = parallelism(rows.sparkSession)
    return rows.repartition(cores * math.ceil(n_rows / (cores * ROWS_PER_TASK)), *keys)


def has_crowded_group(rows: DataFrame, group: Sequence[Column | str]) -> bool:
    """Return whether any group is skewed: large, and several times the mean row count per core.

    Groups are counted in a fixed number of hash buckets, so very little data is shuffled.
    """
    bucket_counts = rows.groupBy(pmod(xxhash64(*group), lit(_BUCKETS))).count()
    max_count, total_count = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    if not total_count:
        return False
    return max_count > max(
        MIN_CROWDED_ROWS, FAIR_SHARES * total_count / parallelism(rows.sparkSession)
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], measures: Measures, salt_by: str
) -> DataFrame:
    """Add group-level `measures` to every row, without shuffling a whole group to one task.

    Each group is salted into at most one bucket per core by the hash of `salt_by`. Each bucket gets
    its own copy of the aggregates, so the join back is balanced too. A plain join to an aggregate
    would be skewed: both sides share their partitioning, which AQE then cannot split.
    """
    salt = pmod(xxhash64(salt_by), lit(parallelism(rows.sparkSession)))
    rows = rows.withColumn("_salt", salt)
    salted_keys = [*keys, "_salt"]
    partials = rows.groupBy(*salted_keys).agg(*combiners.partial_aggregates(measures))
    group_totals = partials.select(
        *salted_keys, *combiners.merge_over_window(measures, Window.partitionBy(*keys))
    )
    return null_safe_join(rows, group_totals, salted_keys).drop("_salt")
