"""General-purpose column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, sort_array


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so `withColumn` evaluates it once.

    The optimizer inlines an expression from a plain projection into every downstream filter that
    uses it, and each copy is evaluated separately. It never inlines one from a generator.
    """
    return explode(array(expr))


def median_of(values: Sequence[Column]) -> Column:
    """Return the row-wise median of an odd number of non-null columns."""
    return sort_array(array(*values))[len(values) // 2]
