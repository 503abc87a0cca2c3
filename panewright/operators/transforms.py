"""Row-wise transformations that apply user-supplied functions to batch or streaming DataFrames.

Each function maps a DataFrame to a Column. It may use built-in expressions, which Spark optimizes
and pushes down to the scan, or call a pandas UDF for logic that requires Python.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, posexplode, struct

RowFunction = Callable[[DataFrame], Column]


def filter_map(
    rows: DataFrame, predicate: RowFunction, to_pair: RowFunction
) -> DataFrame:
    """Filter rows by `predicate` and add the two fields of the struct returned by `to_pair`.

    The new columns are named `key` and `value`.
    """
    filtered = rows.where(predicate(rows))
    paired = filtered.withColumn("_pair", to_pair(filtered))
    key, value = (col("_pair")[name] for name in paired.schema["_pair"].dataType.names)
    return paired.withColumns({"key": key, "value": value}).drop("_pair")


def flat_map(
    rows: DataFrame, to_array: RowFunction, index_col: str, element_col: str
) -> DataFrame:
    """Explode the array returned by `to_array` into one row per element, with its 0-based index."""
    return rows.select("*", posexplode(to_array(rows)).alias(index_col, element_col))


def fan_out(
    rows: DataFrame, keep_cols: list[str], *branches: dict[str, Column]
) -> DataFrame:
    """Emit one row per input row and branch, with `keep_cols` and the branch's columns.

    Equivalent to a union of one projection per branch, but reads and parses the input only once.
    """
    names = list(branches[0])
    structs = [
        struct(*(branch[name].alias(name) for name in names)) for branch in branches
    ]
    return rows.select(*keep_cols, inline(array(*structs)))


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the scan."""
    for column in columns:
        rows = rows.where(col(column).isNotNull())
    return rows
