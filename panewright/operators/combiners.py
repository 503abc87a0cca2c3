"""Mergeable aggregates for multi-stage aggregation, which spreads a hot key across tasks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

# A sketch of 2**14 registers has a standard error of 0.8% and takes at most 16 kB.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Combiner:
    """An aggregate defined by an input expression, a merge function and a finalizer.

    `value` is the per-row input. `combine` aggregates those values; it must be associative and
    commutative and accept its own output. `finish` converts the merged result to the final value.

    If partial results have a different type from the input values (sketches, for example), `start`
    aggregates the values and `combine` only merges partial results.

    `combine_over` is an optional window function version of `combine`. It makes running aggregates
    much cheaper when `combine` is not a simple built-in Spark aggregate.
    """

    value: Column
    combine: Callable[[Column], Column]
    finish: Callable[[Column], Column] = lambda combined: combined
    start: Callable[[Column], Column] | None = None
    combine_over: Callable[[Column, WindowSpec], Column] | None = None


Measures = Mapping[str, Combiner]


def count() -> Combiner:
    """Count the rows."""
    return Combiner(lit(1).cast("long"), F.sum)


def total(column: str) -> Combiner:
    """Sum the non-null values. The result is null if there are none."""
    return Combiner(col(column), F.sum)


def least(column: str) -> Combiner:
    return Combiner(col(column), F.min)


def greatest(column: str) -> Combiner:
    return Combiner(col(column), F.max)


def mean(column: str) -> Combiner:
    """Average the non-null values. The result is null if there are none."""
    return weighted_mean(col(column), lit(1))


def weighted_mean(value: Column, weight: Column) -> Combiner:
    """Average the values like `mean`, weighting each by `weight`."""
    return Combiner(
        struct(
            (value * weight).alias("sum"), when(isnotnull(value), weight).alias("n")
        ),
        lambda partial: struct(
            F.sum(partial["sum"]).alias("sum"), F.sum(partial["n"]).alias("n")
        ),
        lambda combined: try_divide(combined["sum"], combined["n"]),
        combine_over=lambda partial, window_spec: struct(
            *(
                F.sum(partial[name]).over(window_spec).alias(name)
                for name in ("sum", "n")
            )
        ),
    )


def approx_distinct(column: str) -> Combiner:
    """Estimate the number of distinct non-null, non-empty values with a HyperLogLog sketch."""
    return Combiner(
        col(column),
        hll_union_agg,
        hll_sketch_estimate,
        start=lambda value: hll_sketch_agg(value, SKETCH_BITS),
    )


def partial_aggregates(measures: Measures) -> list[Column]:
    """Build expressions that aggregate input rows into one partial result per measure."""
    return [
        (measure.start or measure.combine)(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def unused_columns(df: DataFrame, measures: Measures) -> set[str]:
    """Return the columns of `df` that `partial_aggregates` is known not to reference."""
    plan = (
        df.agg(F.count("*"), *partial_aggregates(measures))
        ._jdf.queryExecution()
        .analyzed()
    )
    references = plan.references().toSeq()
    used_columns = {references.apply(i).name() for i in range(references.size())}
    # Spark extracts some expressions into a separate plan node, which may reference any column.
    return set(df.columns) - used_columns if used_columns <= set(df.columns) else set()


def merge_aggregates(measures: Measures) -> list[Column]:
    """Build expressions that merge the results of `partial_aggregates`."""
    return [
        measure.combine(col(name)).alias(name) for name, measure in measures.items()
    ]


def merge_over_window(measures: Measures, window_spec: WindowSpec) -> list[Column]:
    """Merge and finalize partials over a window. Each measure must be a single aggregate function."""
    return [
        measure.finish(measure.combine(col(name)).over(window_spec)).alias(name)
        for name, measure in measures.items()
    ]


def over(measure: Combiner, partials: Column, window_spec: WindowSpec) -> Column | None:
    """Merge `partials` over a window frame, or return None if the measure does not support it."""
    if measure.combine_over:
        return measure.combine_over(partials, window_spec)
    is_simple_aggregate = measure.combine in (F.sum, F.min, F.max)
    return measure.combine(partials).over(window_spec) if is_simple_aggregate else None


def finished(measures: Measures) -> list[Column]:
    """Build expressions that compute final values from fully merged partial results."""
    return [measure.finish(col(name)).alias(name) for name, measure in measures.items()]
