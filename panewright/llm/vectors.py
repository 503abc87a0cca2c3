"""Shared vector search utilities: input validation and sharded top-k search over query blocks."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from panewright.llm.batches import concat_ranges
from panewright.llm.frames import spread
from panewright.session import parallelism

# A task holds one shard and one block of queries, of at most this many components each.
SHARD_COMPONENTS = 2**21
QUERY_BLOCK_COMPONENTS = 2**20
MIN_SHARD_ROWS = 1024


def select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `id` and double-precision `vector` from rows with an id and only finite components.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = rows.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    valid_vectors = vectors.where(col("id").isNotNull() & is_finite)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension, clamped to at least 2."""
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, max(width or 0, 2)


def estimate_rows_per_shard(spark: SparkSession, count: int, width: int) -> int:
    """Estimate a shard row count that fits in task memory and uses the available parallelism."""
    target_rows = max(math.ceil(count / parallelism(spark)), MIN_SHARD_ROWS)
    return max(min(target_rows, SHARD_COMPONENTS // width), 1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert `vectors` to a matrix with one row each, zero-padded or truncated to `width`.

    This preserves inner products with vectors of at most `width` components.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = concat_ranges(0, lengths)
    matrix = np.zeros((len(vectors), width), values.dtype)
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def top_k_across_shards(
    entries: DataFrame,
    probes: DataFrame,
    query_components: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
) -> DataFrame:
    """Return each query's top `k` results across shards: `query_id`, `rank`, `vec_id` and `score`.

    `search` receives the entries of one `shard` and a block of the `probes` routed to it, and
    returns the best matches as `query_id`, `vec_id` and `score`.
    """
    n_blocks = max(math.ceil(query_components / QUERY_BLOCK_COMPONENTS), 1)
    entries = entries.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    probes = probes.withColumn("block", pmod(F.hash("id"), lit(n_blocks)))

    def search_if_non_empty(
        shard_entries: pa.Table, block_probes: pa.Table
    ) -> pa.Table:
        if len(shard_entries) and len(block_probes):
            return search(shard_entries, block_probes)
        return pa.table({})

    group_keys = ["shard", "block"]
    cogrouped = (
        spread(entries, *group_keys)
        .groupBy(*group_keys)
        .cogroup(spread(probes, *group_keys).groupBy(*group_keys))
    )
    shard_results = cogrouped.applyInArrow(
        search_if_non_empty, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)
