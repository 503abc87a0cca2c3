"""Running aggregates and other ordered per-key computations that stay parallel under key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    row_number,
    sequence,
    struct,
)

from panewright.functions.clock import ARRIVAL_COL, add_seconds, floor_time
from panewright.operators import combiners
from panewright.operators.combiners import Measures
from panewright.operators.joins import null_safe_join
from panewright.operators.skew import with_group_totals

# Wider slices duplicate fewer rows (here one in five); narrower ones spread a hot key over more tasks.
HORIZONS_PER_SLICE = 5


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running sum of each of `amounts`, including the current row.

    `stretch` splits a key's rows into consecutive buckets and must be non-decreasing in `order`.
    Each bucket is summed independently and then offset by the total of the preceding buckets, so
    the per-key sort sees only one row per bucket. Ties in `order` are accumulated row by row.
    """

    def add_offset(local_sum: Column, offset: Column) -> Column:
        return local_sum + coalesce(offset, lit(0))

    return _with_running_aggregates(
        rows, keys, order, stretch, amounts, F.sum, add_offset, Window.currentRow
    )


def earlier_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Like `running_sums`, but add the maximum over preceding rows (null for a key's first row)."""
    return _with_running_aggregates(
        rows, keys, order, stretch, amounts, F.max, greatest, -1
    )


def running_partials(
    rows: DataFrame, keys: Sequence[str], index_col: str, measures: Measures
) -> DataFrame:
    """Merge each row's partial `measures` with those of all lower-indexed rows of the same key.

    Not every combiner can be a window function, so this uses only aggregations, as in a Fenwick
    tree: rows are merged in aligned blocks of 1, 2, 4 and so on, and each row joins one block per
    set bit of its index. No per-key sort is needed.
    """
    max_index = {"_highest": combiners.greatest(index_col)}
    rows = with_group_totals(
        rows.select(*keys, index_col, *measures), keys, max_index, salt_by=index_col
    )
    levels = rows.withColumn(
        "_level", explode(sequence(lit(0), length(F.bin("_highest"))))
    )
    levels = levels.withColumn(
        "_pair", call_function("shiftright", index_col, col("_level") + 1)
    )
    block_keys = [*keys, "_level", "_pair"]
    is_bit_set = bit_get(index_col, "_level") == 1
    blocks = (
        levels.where(~is_bit_set)
        .groupBy(*block_keys)
        .agg(*combiners.merge_aggregates(measures))
    )
    preceding_blocks = null_safe_join(
        levels.where(is_bit_set).select(*block_keys, index_col), blocks, block_keys
    )
    partials = (
        df.select(*keys, index_col, *measures) for df in (preceding_blocks, rows)
    )
    return (
        DataFrame.union(*partials)
        .groupBy(*keys, index_col)
        .agg(*combiners.merge_aggregates(measures))
    )


def assign_overlapping_slices(rows: DataFrame, reach: int) -> DataFrame:
    """Assign rows to overlapping arrival-time slices that can be processed independently.

    `reach` is the lookahead in seconds, or the lookback if negative. Every row is assigned to its
    own `slice`. Rows near a boundary are also copied to the adjacent slice that needs them, with
    `is_context` set.
    """
    width = abs(reach) * HORIZONS_PER_SLICE
    primary_slice = floor_time(ARRIVAL_COL, width)
    context_slice = floor_time(add_seconds(ARRIVAL_COL, -reach), width)
    sliced = rows.withColumn(
        "slice", explode(array_distinct(array(primary_slice, context_slice)))
    )
    return sliced.withColumn("is_context", col("slice") != primary_slice)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `k` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).where(col("place") <= k)


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    amounts: Mapping[str, Column],
    agg_fn: Callable[[str], Column],
    merge_fn: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    # A struct join key is null-safe, and lets the window function reuse the join's shuffle.
    rows = rows.withColumns(
        {"_part": struct(*keys, stretch.alias("_stretch")), **amounts}
    )
    preceding_spec = (
        Window.partitionBy(*(col("_part")[key] for key in keys))
        .orderBy("_part._stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_aggs = rows.groupBy("_part").agg(
        *(agg_fn(name).alias(name) for name in amounts)
    )
    offsets = bucket_aggs.select(
        "_part",
        *(agg_fn(name).over(preceding_spec).alias(f"_{name}") for name in amounts),
    )
    running_spec = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    running_exprs = {
        name: merge_fn(agg_fn(name).over(running_spec), col(f"_{name}"))
        for name in amounts
    }
    return rows.join(offsets, "_part").withColumns(running_exprs).drop(*offsets.columns)
