"""Custom Python aggregations for logic that Spark's built-in functions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, lit
from pyspark.sql.types import DataType

from panewright.functions.clock import ARRIVAL_COL, floor_time
from panewright.operators.combiners import Combiner
from panewright.operators.transforms import fan_out, drop_null_rows


@dataclass(frozen=True)
class Reducer:
    """Wraps a function that reduces a non-empty list to one value, like `sum` or `max`.

    The function must be order-independent and accept its own results as input. Pre-aggregate the
    rows with `thin_out` first, then aggregate them over any window with `combiner`.
    """

    function: Callable[[list], Any]

    def thin_out(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value_col: str,
        time_col: str = ARRIVAL_COL,
    ) -> DataFrame:
        """Pre-aggregate `value_col` per key and second within each Arrow batch, without a shuffle.

        Each group yields two rows: the reduced value at its earliest timestamp, and a null at its
        latest. This preserves window and session bounds, while the lists collected for a hot key
        hold one value per batch and second instead of one per row.
        """
        reduce_fn = self.function
        group_cols = [*keys, "_second"]

        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grouped = pa.table(batch).group_by(group_cols, use_threads=False)
                aggregated = grouped.aggregate(
                    [(value_col, "list"), (time_col, "min"), (time_col, "max")]
                )
                reduced_values = [
                    reduce_fn(values)
                    for values in aggregated[f"{value_col}_list"].to_pylist()
                ]
                output_columns = {
                    **{key: aggregated[key] for key in keys},
                    value_col: pa.array(reduced_values, batch[value_col].type),
                    time_col: aggregated[f"{time_col}_min"],
                    "_last": aggregated[f"{time_col}_max"],
                }
                yield from pa.table(output_columns).to_batches()

        projected = drop_null_rows(rows, value_col).select(*keys, value_col, time_col)
        reduced = projected.withColumn("_second", floor_time(time_col, 1)).mapInArrow(
            reduce_batches, f"{projected.schema.toDDL()}, _last timestamp"
        )
        first_row = {time_col: col(time_col), value_col: col(value_col)}
        return fan_out(
            reduced,
            list(keys),
            first_row,
            {time_col: col("_last"), value_col: lit(None)},
        )

    def combiner(self, value_col: str, data_type: DataType) -> Combiner:
        """Build the combiner for a `value_col` that `thin_out` has pre-aggregated."""
        reduce_fn = self.function

        @arrow_udf(data_type)
        def reduce_lists(lists: pa.Array) -> pa.Array:
            return pa.array(map(reduce_fn, lists.to_pylist()), lists.type.value_type)

        return Combiner(
            col(value_col), lambda values: reduce_lists(collect_list(values))
        )
