"""Join helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row memory overhead of a lookup table in a hash relation, excluding the key string.
_BYTES_PER_ROW = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating null keys as equal, as `groupBy` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def estimate_lookup_bytes(table: DataFrame, key: str) -> int:
    """Estimate the in-memory size of a lookup table with one numeric value per key."""
    row_bytes = octet_length(col(key).cast("string")) + _BYTES_PER_ROW
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    table_bytes: int,
    columns: Mapping[str, str],
    default: float | None = None,
) -> DataFrame:
    """Enrich `rows` from a key-value `table`. `columns` maps each join key to its output column.

    The table is broadcast only if its measured size is within `MAX_BROADCAST_BYTES`. Larger tables
    use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    if table_bytes <= MAX_BROADCAST_BYTES:
        table = broadcast(table)
    for join_key, output_col in columns.items():
        rows = rows.join(table.toDF(join_key, output_col), join_key, "left")
    return rows.withColumns(
        {
            output_col: coalesce(output_col, lit(default))
            for output_col in columns.values()
        }
    )
