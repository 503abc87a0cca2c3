"""Early, on-time and late results of tumbling and sliding windows.

Data is partitioned by key *and* window, so a hot key is spread over as many tasks as it has
windows, and no step buffers a window's rows in memory. `streaming.incremental` runs this on streams.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import PySparkTypeError, UnsupportedOperationException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from panewright.functions.clock import (
    ARRIVAL_COL,
    MICROS_PER_SECOND,
    SEQ_COL,
    add_seconds,
    floor_div,
)
from panewright.operators import combiners
from panewright.operators.combiners import Measures
from panewright.operators.crowded_panes import cut_crowded
from panewright.operators.joins import null_safe_join
from panewright.operators.running import running_partials, running_sums
from panewright.operators.skew import dealt, estimated_rows
from panewright.operators.timed_panes import SUMMARY_COLUMNS, TimedPaneSplitter
from panewright.operators.triggers import Trigger, firing_struct
from panewright.operators.windows import Sliding, assign_windows

PANE_COLUMNS = ("window_start", "window_end", "pane_index", "fire_reason", "fire_ts")

_RUNNING_PREFIX = "running_"

# Width of the time buckets used to number the rows of a skewed window in parallel.
_TIME_BUCKET_US = 10_000

# Rows per chunk in the range join that matches rows to their panes.
_CHUNK_ROWS = 64


def pane_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    trigger: Trigger,
    value: str | Measures | None = None,
    time_col: str = ARRIVAL_COL,
    lateness: int = 0,
    crowded: bool = False,
) -> DataFrame:
    """Return one row per pane: `keys`, `PANE_COLUMNS`, `n_rows` and the `total` of column `value`.

    `value` may also be a mapping of measures, which then replace `total`. Each aggregate is
    returned twice: for the pane's own rows, and cumulatively for the window as `running_rows`,
    `running_total` and so on. Use `discarding` or `accumulating` to select one of the two.

    Windows are assigned by `time_col`, and rows that arrive `lateness` seconds or more after their
    window's end are dropped. `crowded` handles skew by spreading even a single window over many
    tasks, at the cost of extra shuffles. It does not change the result.
    """
    aggregator = FixedPanes(
        keys, window, trigger, value, time_col, lateness, crowded
    ).for_rows(rows)
    aggregator = replace(aggregator, n_rows=estimated_rows(rows))
    return aggregator.finished(
        aggregator.continued(aggregator.cut(aggregator.assign(rows)))
    )


def discarding(panes: DataFrame, total_name: str = "total") -> DataFrame:
    """Return incremental panes: `n_rows` and the measures cover only rows since the last pane."""
    running_cols = (name for name in panes.columns if name.startswith(_RUNNING_PREFIX))
    return panes.drop(*running_cols).withColumnRenamed("total", total_name)


def accumulating(panes: DataFrame, total_name: str = "total") -> DataFrame:
    """Return cumulative panes: `n_rows` and the measures cover the whole window so far."""
    running_cols = (name for name in panes.columns if name.startswith(_RUNNING_PREFIX))
    renames = {name: name.removeprefix(_RUNNING_PREFIX) for name in running_cols} | {
        "running_rows": "n_rows"
    }
    return (
        panes.drop(*renames.values())
        .withColumnsRenamed(renames)
        .withColumnRenamed("total", total_name)
    )


@dataclass(frozen=True)
class FixedPanes:
    """The steps of `pane_aggregate`, which streaming queries run for each micro-batch.

    Integer sums are computed while rows are split into panes. Other measures need an extra
    aggregation, plus a join if their values cannot be carried with the rows, as with `crowded`.
    `n_rows` is the estimated input row count, which determines the number of partitions.
    """

    keys: Sequence[str]
    window: Sliding
    trigger: Trigger
    value: str | Measures | None = None
    time_col: str = ARRIVAL_COL
    lateness: int = 0
    crowded: bool = False
    n_rows: int = 0

    @property
    def group(self) -> list[str]:
        return [*self.keys, "window_end"]

    @property
    def measures(self) -> Measures:
        return self.value if isinstance(self.value, Mapping) else {}

    def for_rows(self, rows: DataFrame) -> Self:
        """Return this aggregator, converting a non-integer `value` column to a sum measure."""
        is_column = isinstance(self.value, str)
        if is_column and not isinstance(rows.schema[self.value].dataType, IntegralType):
            return replace(self, value={"total": combiners.total(self.value)})
        return self

    def assign(self, rows: DataFrame) -> DataFrame:
        """Emit each row once per window it is assigned to, adding `window_end`."""
        lateness = None if self.time_col == ARRIVAL_COL else self.lateness
        return assign_windows(rows, self.window, self.time_col, lateness).drop(
            "window_start"
        )

    def unused_columns(self, windowed: DataFrame) -> set[str]:
        """Return the columns needed neither for pane assignment nor by the `measures`."""
        candidate_cols = windowed.drop(*self.group, ARRIVAL_COL, SEQ_COL).columns
        return combiners.unused_columns(windowed, self.measures).intersection(
            candidate_cols
        )

    def number(self, windowed: DataFrame) -> DataFrame:
        """Add a 1-based `row_number` per key and window, in arrival order."""
        if not self.crowded:
            windowed = self._dealt(windowed, self.group)
            window_spec = Window.partitionBy(*self.group).orderBy(ARRIVAL_COL, SEQ_COL)
            return windowed.withColumn(
                "row_number", row_number().over(window_spec).cast("long")
            )
        time_bucket = floor_div(unix_micros(ARRIVAL_COL), _TIME_BUCKET_US)
        return running_sums(
            windowed,
            self.group,
            [ARRIVAL_COL, SEQ_COL],
            time_bucket,
            {"row_number": lit(1)},
        )

    def cut(self, windowed: DataFrame) -> DataFrame:
        """Compute the panes of this batch alone, with `last_row_number` and partial measures."""
        if single_pass := self._can_carry_values(windowed):
            panes = self._cut_with_measures(windowed)
            sum_cols = ["n_rows", "running_rows"]
            measure_cols = ["_measures.*"]
        else:
            panes = self._cut_with_totals(windowed)
            sum_cols = ["n_rows", "total", "running_rows", "running_total"]
            measure_cols = []
        trigger = self.trigger
        window_end = col("window_end")
        if trigger.once:
            panes = panes.where(col("pane_index") == 0)
        panes = panes.withColumn(
            "_firing", _firing(trigger, window_end, self.lateness)
        ).select(
            *self.keys,
            add_seconds(window_end, -self.window.size).alias("window_start"),
            window_end,
            "pane_index",
            "_firing.*",
            *sum_cols,
            col("running_rows").alias("last_row_number"),
            *measure_cols,
        )
        return (
            self._measured(panes, windowed)
            if self.measures and not single_pass
            else panes
        )

    def continued(
        self, panes: DataFrame, previous_panes: DataFrame | None = None
    ) -> DataFrame:
        """Continue pane indexes and running values from each window's previous pane, if any."""
        if previous_panes is not None:
            offset_cols = [
                "pane_index",
                "running_rows",
                *([] if self.measures else ["running_total"]),
            ]
            incremented = previous_panes.withColumn("pane_index", col("pane_index") + 1)
            offsets = incremented.select(
                *self.group, struct(*offset_cols).alias("_before")
            )
            adjusted = {
                n: col(n) + coalesce(col("_before")[n], lit(0)) for n in offset_cols
            }
            panes = (
                null_safe_join(panes, offsets, self.group, "left")
                .withColumns(adjusted)
                .drop("_before")
            )
        if not self.measures:
            return panes
        pane_keys = [*self.group, "pane_index"]
        running_names = {n: _RUNNING_PREFIX + n for n in self.measures}
        running_spec = self._panes_so_far()
        merged = {
            running_names[n]: combiners.over(m, col(n), running_spec)
            for n, m in self.measures.items()
        }
        if not self.crowded and all(column is not None for column in merged.values()):
            if previous_panes is not None:
                seed = previous_panes.select(
                    *pane_keys, *(col(running_names[n]).alias(n) for n in running_names)
                )
                panes = self._dealt(
                    panes.unionByName(seed, allowMissingColumns=True), self.group
                )
            return panes.withColumns(merged).where(isnotnull("n_rows"))

        partials = panes.select(*pane_keys, *running_names)
        if previous_panes is not None:
            partials = partials.union(
                previous_panes.select(*pane_keys, *running_names.values())
            )
        running = running_partials(partials, self.group, "pane_index", self.measures)
        return null_safe_join(
            panes, running.withColumnsRenamed(running_names), pane_keys
        )

    def finished(self, panes: DataFrame) -> DataFrame:
        final_exprs = {
            prefix + name: measure.finish(col(prefix + name))
            for name, measure in self.measures.items()
            for prefix in ("", _RUNNING_PREFIX)
        }
        return panes.withColumns(final_exprs).drop("last_row_number")

    def _dealt(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return dealt(
            rows, keys, self.n_rows * math.ceil(self.window.size / self.window.period)
        )

    def _cut_with_totals(self, windowed: DataFrame) -> DataFrame:
        projected = windowed.select(*self._cutter_input(windowed), SEQ_COL)
        trigger = self.trigger
        group = [*self.keys, "end_us"]
        split = (
            cut_crowded
            if self.crowded
            else _split_panes_by_timer if trigger.delay else _split_panes_by_count
        )
        panes = split(
            projected if self.crowded else self._dealt(projected, group), group, trigger
        )
        return panes.withColumn("window_end", timestamp_micros("end_us"))

    def _can_carry_values(self, windowed: DataFrame) -> bool:
        """Return whether the measures can be aggregated in the same pass that assigns panes.

        This excludes `once` triggers: values must not be evaluated for rows after the first pane.
        """
        if not self.measures or self.crowded or self.trigger.once:
            return False
        projected, _ = self._with_values(windowed)
        return _is_arrow_compatible(projected.schema)

    def _with_values(self, windowed: DataFrame) -> tuple[DataFrame, Measures]:
        """Return the rows with measure inputs projected, and measures that read those columns."""
        value_exprs = {
            f"_value_{i}": measure.value
            for i, measure in enumerate(self.measures.values())
        }
        measures = {
            name: replace(measure, value=col(column))
            for (name, measure), column in zip(self.measures.items(), value_exprs)
        }
        rows = windowed.withColumns(value_exprs)
        return rows.drop(*replace(self, value=measures).unused_columns(rows)), measures

    def _cut_with_measures(self, windowed: DataFrame) -> DataFrame:
        """Assign sorted rows to panes and aggregate them, reading and sorting the input only once."""
        ordered = self._dealt(windowed, self.group).sortWithinPartitions(
            *self.group, ARRIVAL_COL, SEQ_COL
        )
        rows, measures = self._with_values(ordered)
        if self.trigger.delay:
            splitter = _build_timed_splitter([*self.keys, "end_us"], self.trigger)
            schema = StructType([*rows.schema, StructField("_pane", LongType())])
            rows = rows.withColumn("_row", struct(*self._cutter_input(rows)))
            # Repartition because Spark loses partitioning information after `mapInArrow`.
            with_pane = self._dealt(rows.mapInArrow(splitter.place, schema), self.group)
        else:
            with_pane = rows.withColumn(
                "_pane", _pane_index_by_count(self.group, self.trigger)
            )
        panes = with_pane.groupBy(*self.group, col("_pane").alias("pane_index")).agg(
            unix_micros(F.min(ARRIVAL_COL)).alias("first_us"),
            unix_micros(F.max(ARRIVAL_COL)).alias("last_us"),
            count("*").alias("n_rows"),
            struct(*combiners.partial_aggregates(measures)).alias("_measures"),
        )
        return panes.withColumn(
            "running_rows", F.sum("n_rows").over(self._panes_so_far())
        )

    def _cutter_input(self, windowed: DataFrame) -> list[Column | str]:
        return [
            *self.keys,
            unix_micros("window_end").alias("end_us"),
            unix_micros(ARRIVAL_COL).alias("arrival_us"),
            row_contribution(windowed, None if self.measures else self.value).alias(
                "amount"
            ),
        ]

    def _panes_so_far(self) -> WindowSpec:
        window_spec = Window.partitionBy(*self.group).orderBy("pane_index")
        return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _measured(self, panes: DataFrame, windowed: DataFrame) -> DataFrame:
        """Join rows to panes on their row number range and aggregate the measures per pane."""
        panes = panes.drop("total", "running_total")
        last_row = col("_pane.last_row_number")
        first_row = last_row - col("_pane.n_rows") + 1
        chunk_ids = explode(
            sequence(
                floor_div(first_row, _CHUNK_ROWS), floor_div(last_row, _CHUNK_ROWS)
            )
        )
        pane_ranges = panes.select(*self.group, struct("*").alias("_pane")).withColumn(
            "_lot", chunk_ids
        )
        rows = self.number(windowed).withColumn(
            "_lot", floor_div(col("row_number"), _CHUNK_ROWS)
        )
        # A struct join key is null-safe, and lets the aggregation reuse the join's shuffle.
        join_key = struct(*self.group, "_lot")
        join_key = join_key.cast(rows.select(join_key).schema[0].dataType.toNullable())
        pane_ranges = self._dealt(
            pane_ranges.select(join_key.alias("_lot"), "_pane"), ["_lot"]
        ).hint("merge")
        with_pane = self._dealt(rows.withColumn("_lot", join_key), ["_lot"]).join(
            pane_ranges, "_lot"
        )
        with_pane = with_pane.where(col("row_number").between(first_row, last_row))
        partials = with_pane.groupBy("_lot", "_pane").agg(
            *combiners.partial_aggregates(self.measures)
        )
        partition_keys = [*self.group, "pane_index"] if self.crowded else self.group
        partials = self._dealt(
            partials.select("_pane.*", *self.measures), partition_keys
        )
        return partials.groupBy(*panes.columns).agg(
            *combiners.merge_aggregates(self.measures)
        )


def row_contribution(rows: DataFrame, value_col: str | None) -> Column:
    """Return the amount a row adds to its pane's total, treating null as zero."""
    if value_col is None:
        return lit(0).cast("long")
    if not isinstance(rows.schema[value_col].dataType, IntegralType):
        raise TypeError(f"panes sum integers, and {value_col} is not one")
    return coalesce(value_col, lit(0)).cast("long")


def _is_arrow_compatible(schema: StructType) -> bool:
    try:
        to_arrow_schema(schema, error_on_duplicated_field_names_in_struct=True)
    except (PySparkTypeError, UnsupportedOperationException):
        return False
    return True


def _split_panes_by_count(
    rows: DataFrame, group: list[str], trigger: Trigger
) -> DataFrame:
    """Build panes from each row's position among on-time or late rows, for triggers with no delay."""
    is_late = col("arrival_us") >= col("end_us")
    running_spec = (
        Window.partitionBy(*group)
        .orderBy("arrival_us", SEQ_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def chunk_index(condition: Column, pane_size: int | None) -> Column:
        return (
            floor_div(count_if(condition).over(running_spec) - 1, pane_size)
            if pane_size
            else lit(0)
        )

    pane_keys = {
        "_late": is_late,
        "_lot": when(is_late, chunk_index(is_late, trigger.late_count)).otherwise(
            chunk_index(~is_late, trigger.count)
        ),
    }
    panes = (
        rows.withColumns(pane_keys)
        .groupBy(*group, *pane_keys)
        .agg(
            F.max("arrival_us").alias("last_us"),
            count("*").alias("n_rows"),
            F.sum("amount").alias("total"),
        )
    )
    pane_spec = Window.partitionBy(*group).orderBy(*pane_keys)
    return panes.withColumns(
        {
            "pane_index": count("*").over(pane_spec) - 1,
            "running_rows": F.sum("n_rows").over(pane_spec),
            "running_total": F.sum("total").over(pane_spec),
        }
    )


def _pane_index_by_count(group: list[str], trigger: Trigger) -> Column:
    """Compute `pane_index` from the on-time and late panes opened so far, for triggers with no delay."""
    is_late = col(ARRIVAL_COL) >= col("window_end")
    window_spec = Window.partitionBy(*group).orderBy(ARRIVAL_COL, SEQ_COL)

    def count_panes(condition: Column, pane_size: int | None) -> Column:
        n_rows = count_if(condition).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            floor_div(n_rows - 1, pane_size) + 1 if pane_size else least(n_rows, lit(1))
        )

    return (
        count_panes(~is_late, trigger.count)
        + count_panes(is_late, trigger.late_count)
        - 1
    )


def _build_timed_splitter(group: list[str], trigger: Trigger) -> TimedPaneSplitter:
    return TimedPaneSplitter(
        group=tuple(group),
        delay_us=trigger.delay * MICROS_PER_SECOND,
        count=trigger.count,
        require_both=trigger.require_both,
        late_count=trigger.late_count,
    )


def _split_panes_by_timer(
    rows: DataFrame, group: list[str], trigger: Trigger
) -> DataFrame:
    """Build panes for a trigger with a delay. `rows` must already be partitioned by `group`."""
    splitter = _build_timed_splitter(group, trigger)
    summary_fields = [StructField(name, LongType()) for name in SUMMARY_COLUMNS]
    schema = StructType([*(rows.schema[name] for name in group), *summary_fields])
    ordered = rows.sortWithinPartitions(*group, "arrival_us", SEQ_COL)
    return ordered.drop(SEQ_COL).mapInArrow(splitter.summarise, schema)


def _firing(trigger: Trigger, window_end: Column, lateness: int) -> Column:
    """Derive a pane's firing reason and time from its row count and first and last arrival times."""
    last_ts = timestamp_micros("last_us")
    count_reached = col("n_rows") >= trigger.count if trigger.count else lit(False)
    cases = when(
        (last_ts >= window_end) & (col("n_rows") == lit(trigger.late_count)),
        firing_struct("late_count", last_ts),
    ).when(
        last_ts >= window_end,
        firing_struct("expiry", add_seconds(window_end, lateness)),
    )
    if not trigger.delay:
        return cases.when(count_reached, firing_struct("count", last_ts)).otherwise(
            firing_struct("close", window_end)
        )

    deadline = add_seconds(timestamp_micros("first_us"), trigger.delay)
    fired_by_count = count_reached
    fired_by_delay = deadline < window_end
    if trigger.require_both:
        fired_by_count = count_reached & (last_ts >= deadline)
        fired_by_delay = count_reached & fired_by_delay
    return (
        cases.when(fired_by_count, firing_struct("count", last_ts))
        .when(fired_by_delay, firing_struct("delay", deadline))
        .otherwise(firing_struct("close", window_end))
    )
