"""Interleave sources so every prefix of the mix matches the target weights. Spark built-ins only.

Implements proportionate-fair scheduling (Baruah et al., "Proportionate Progress", 1996). Block j
(zero-based) of a source with weight w is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any
t slots, a source has been scheduled more than w * t - 1 and fewer than w * t + 1 times.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is
computed, and each document's slot is derived in parallel from its rank within its source.

Sources of equal weight can share a lane, which is scheduled with their combined weight and serves
them round-robin. Each block still falls between its own source's release and deadline, and the
number of lanes is at most the square root of twice the period.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    col,
    element_at,
    floor,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from panewright.llm.frames import (
    bind,
    hint_lookup_join,
    materialize,
    spread,
    unique_column_name,
)

# Applies to `TargetWeights`, where each source has its own lane. A weights DataFrame has no limit.
MAX_PERIOD = 10_000

# Weights are scaled up until the smallest reaches this value or one unit is a single document.
_FINE_WEIGHT = 50

# Number of slots per segment when generating the schedule for a period.
_STRETCH = 1024

# Target rows per slice and minimum number of slices when ranking a source.
SLICE_ROWS = 2**14
MIN_SLICES = 256

MIX_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


class TargetWeights(NamedTuple):
    """Integer `weights` by source. Unlisted sources share the weight `others`."""

    weights: Mapping[str | None, int]
    others: int = 0


class _Lanes(NamedTuple):
    """Slots per period and source count for each lane. Stream n is in lane n % (lane count)."""

    quotas: list[int]
    members: list[int]


def compute_temperature_weights(
    docs: DataFrame,
    *,
    temperature: float = 2.0,
    max_boost: float = 2.0,
    resolution: int = 2000,
    source_col: str = "source",
) -> DataFrame:
    """Compute a `weight` for each `source`, proportional to (document count) ** (1 / `temperature`).

    Each source is capped at `max_boost` times its share of the corpus, since a mix ends when any
    source is exhausted. Weights are rounded down to integers, with a minimum of 1. One unit is
    1 / `resolution` of the mix, or less if the smallest source needs more precision.
    """
    sizes = materialize(
        docs.groupBy(col(source_col).cast("string").alias("source")).count()
    )
    tempered = col("count") ** (1 / temperature)
    n_docs, tempered_sum = (
        sum_ or 1 for sum_ in sizes.agg(F.sum("count"), F.sum(tempered)).first()
    )
    share = least(tempered / tempered_sum, max_boost * col("count") / n_docs)
    min_share = sizes.agg(F.min(share)).first()[0] or 1
    scale = max(resolution, min(n_docs, math.ceil(_FINE_WEIGHT / min_share)))
    weight = greatest(floor(scale * share + 1e-9), lit(1))
    return sizes.select("source", weight.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    targets: TargetWeights | DataFrame,
    *,
    block_size: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Annotate every row of `docs` with its position in the mix.

    Each source is shuffled by `seed` and split into blocks of `block_size` documents. A row gets
    its source's `target_share`, its `block` with that block's `release`, `deadline` and `slot`, and
    its own `position`. Rows are `selected` up to the first position whose source is exhausted,
    which gives the longest mix that preserves the weights without repeating a document.

    `targets` may be a DataFrame with one `weight` per `source`, in which case deadline ties go to
    the lane with the higher weight. Otherwise they go to the source listed first. Null is treated
    as a regular source. Sources without documents are excluded from the weights; rows of a source
    without weight have a null position and are not selected. Rows with null or duplicate ids each
    get a position. The schedule does not depend on the document text.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    rows = docs.select(
        struct("*").alias("row"),
        col(source_col).cast("string").alias("source"),
        xxhash64(lit(seed), id_col).alias("draw"),
    )
    assign_lanes = (
        _assign_lanes_by_name
        if isinstance(targets, TargetWeights)
        else _assign_lanes_by_weight
    )
    rows, lanes, max_stream_size = assign_lanes(rows, targets)

    schedule = hint_lookup_join(
        materialize(_build_period_schedule(docs.sparkSession, lanes.quotas))
    )
    ranked, end_ranks = _rank_within_streams(rows, max_stream_size)
    cutoff = (
        _assign_schedule_slots(end_ranks, schedule, lanes, block_size)
        .agg(F.min("position"))
        .first()[0]
    )
    selected = coalesce(col("position") < lit(cutoff), lit(False))
    scheduled = _assign_schedule_slots(ranked, schedule, lanes, block_size).withColumn(
        "selected", selected
    )
    input_cols = (
        col("row")[c].alias(c) for c in docs.columns if c.lower() not in MIX_COLUMNS
    )
    return scheduled.select(*input_cols, *MIX_COLUMNS)


def mix_sources(
    docs: DataFrame,
    targets: TargetWeights | DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    **options: int,
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, unchanged and sorted by mix position."""
    struct_col = unique_column_name(docs, "document")
    packed = docs.select(id_col, source_col, struct("*").alias(struct_col))
    scheduled = schedule_sources(
        packed, targets, id_col=id_col, source_col=source_col, **options
    )
    return scheduled.where("selected").orderBy("position").select(f"{struct_col}.*")


def _assign_lanes_by_name(
    rows: DataFrame, targets: TargetWeights
) -> tuple[DataFrame, _Lanes, int]:
    """Return `rows` with a `stream` column, one lane per stream, and the largest stream's size."""
    weights = [*targets.weights.values(), targets.others]
    _validate_weights(weights)
    rows = rows.withColumn(
        "stream", _stream_index(col("source"), list(targets.weights))
    )
    sizes = dict(rows.groupBy("stream").count().collect())
    quotas = _reduce_by_gcd(
        [int(w) if stream in sizes else 0 for stream, w in enumerate(weights)]
    )
    if sum(quotas) > MAX_PERIOD:
        raise ValueError(
            f"in lowest terms, the weights must add up to at most {MAX_PERIOD}"
        )
    return rows, _Lanes(quotas, [1] * len(quotas)), max(sizes.values(), default=0)


def _assign_lanes_by_weight(
    rows: DataFrame, targets: DataFrame
) -> tuple[DataFrame, _Lanes, int]:
    """Like `_assign_lanes_by_name`, with one stream per source and one lane per distinct weight."""
    join_condition = col("source").eqNullSafe(col("name"))
    target_weights = targets.select(
        col("source").cast("string").alias("name"), "weight"
    )
    sources = (
        rows.groupBy("source").count().join(target_weights, join_condition, "left")
    )
    sources = materialize(sources.fillna(0, "weight"))
    lane_stats = sources.groupBy("weight").agg(
        F.count("*"), F.max("count")
    ).collect() or [(0, 1, 0)]
    lane_stats.sort(key=lambda row: (row[0] * row[1], row[0]), reverse=True)
    weights, source_counts, sizes = map(list, zip(*lane_stats))
    _validate_weights(weights)

    lane = array_position(lit(weights), col("weight")) - 1
    source_idx = (
        row_number().over(Window.partitionBy("weight").orderBy("source")).cast("long")
        - 1
    )
    streams = materialize(
        sources.select("source", source_idx * len(weights) + lane).toDF(
            "name", "stream"
        )
    )
    streams = hint_lookup_join(streams, 64 + coalesce(octet_length("name"), lit(0)))
    quotas = _reduce_by_gcd(
        [int(weight) * count for weight, count in zip(weights, source_counts)]
    )
    return rows.join(streams, join_condition), _Lanes(quotas, source_counts), max(sizes)


def _validate_weights(weights: list[int]) -> None:
    if any(weight < 0 or weight != int(weight) for weight in weights):
        raise ValueError("weights must be whole numbers and not negative")


def _reduce_by_gcd(quotas: list[int]) -> list[int]:
    divisor = math.gcd(*quotas) or 1
    return [quota // divisor for quota in quotas]


def _stream_index(source: Column, names: list[str | None]) -> Column:
    """Return the index of `source` in `names`, or `len(names)` for any unlisted source."""
    names_array = array(*(lit(name) for name in names)).cast("array<string>")
    name_idx = nullif(array_position(names_array, source), lit(0)) - 1
    null_idx = when(source.isNull(), names.index(None) if None in names else None)
    return coalesce(name_idx, null_idx, lit(len(names))).cast("int")


def _build_period_schedule(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """Build one period of the earliest-deadline-first schedule: an `offset` per `lane` and `turn`.

    A single task computes each lane's block count at the start of every segment. The segments are
    then expanded into slots in parallel.
    """
    period, lane_quotas = sum(quotas), lit(quotas)

    def select_next_job(block_counts: Column, slot: Column) -> Column:
        def build_candidate(block: Column, lane: Column) -> Column:
            quota = nullif(lane_quotas[lane], lit(0))
            return when(
                _release_slot(block, quota, period) <= slot,
                array(_deadline_slot(block, quota, period), lane, block),
            )

        return array_min(transform(block_counts, build_candidate))

    def increment_count(block_counts: Column, job: Column) -> Column:
        return transform(
            block_counts, lambda n, lane: n + (lane == job[1]).cast("long")
        )

    def get_slots(segment: Column) -> Column:
        return sequence(
            segment * _STRETCH, least((segment + 1) * _STRETCH, lit(period)) - 1
        )

    def advance_slot(block_counts: Column, slot: Column) -> Column:
        return bind(
            select_next_job(block_counts, slot),
            lambda job: increment_count(block_counts, job),
        )

    def advance_segment(start_counts: Column, segment: Column) -> Column:
        return array_append(
            start_counts,
            aggregate(get_slots(segment), element_at(start_counts, -1), advance_slot),
        )

    def assign_slot(state: Column, slot: Column) -> Column:
        def record_assignment(job: Column) -> Column:
            return _schedule_state(
                increment_count(state["served"], job),
                array_append(state["grants"], job),
            )

        return bind(select_next_job(state["served"], slot), record_assignment)

    last_segment = max(period - 1, 0) // _STRETCH
    initial_counts = array(array_repeat(lit(0), len(quotas))).cast("array<array<long>>")
    leading_segments = F.slice(
        sequence(lit(0), lit(last_segment).cast("long")), 1, last_segment
    )
    segment_starts = spark.range(min(period, 1), numPartitions=1).select(
        posexplode(aggregate(leading_segments, initial_counts, advance_segment)).alias(
            "stretch", "served"
        )
    )
    segment = col("stretch").cast("long")
    initial_state = _schedule_state(col("served"), array())
    assignments = aggregate(
        get_slots(segment), initial_state, assign_slot, lambda state: state["grants"]
    )
    schedule = spread(segment_starts, "stretch").select(
        "stretch", posexplode(assignments).alias("at", "won")
    )
    return schedule.select(
        col("won")[1].cast("int").alias("lane"),
        col("won")[2].alias("turn"),
        (segment * _STRETCH + col("at")).alias("offset"),
    )


def _schedule_state(block_counts: Column, assignments: Column) -> Column:
    return struct(block_counts, assignments).cast(
        "struct<served: array<long>, grants: array<array<long>>>"
    )


def _rank_within_streams(
    rows: DataFrame, max_stream_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return `rows` with their `rank` within their stream, and each stream's first unused rank.

    Slices are range partitions of the `draw` hash, so ranks don't depend on the number of slices.
    """
    slice_bits = max(MIN_SLICES - 1, max_stream_size // SLICE_ROWS).bit_length()
    rows = rows.withColumn("slice", shiftright("draw", 64 - slice_bits))
    counts = rows.groupBy("stream", "slice").count()
    slice_offset = F.sum("count").over(
        Window.partitionBy("stream").orderBy("slice")
    ) - col("count")
    slices = materialize(counts.withColumn("before", slice_offset))
    row_hash = xxhash64(col("row").cast("string"))
    rank_in_slice = row_number().over(
        Window.partitionBy("stream", "slice").orderBy("draw", row_hash)
    )
    ranked = rows.join(hint_lookup_join(slices), ["stream", "slice"])
    end_ranks = slices.groupBy("stream").agg(F.sum("count").alias("rank"))
    return ranked.withColumn("rank", col("before") + rank_in_slice - 1), end_ranks


def _assign_schedule_slots(
    ranked: DataFrame, schedule: DataFrame, lanes: _Lanes, block_size: int
) -> DataFrame:
    period = sum(lanes.quotas)
    lane = (col("stream") % len(lanes.quotas)).cast("int")
    quota = nullif(lit(lanes.quotas)[lane], lit(0))
    n_sources = lit(lanes.members)[lane]
    block = when(quota.isNotNull(), _integer_divide(col("rank"), lit(block_size)))
    lane_block = block * n_sources + _integer_divide(
        col("stream"), lit(len(lanes.quotas))
    )
    slot = _integer_divide(lane_block, quota) * period + col("offset")
    keyed = ranked.withColumns({"lane": lane, "turn": lane_block % quota})
    return keyed.join(schedule, ["lane", "turn"], "left").withColumns(
        {
            "target_share": coalesce(quota / n_sources / max(period, 1), lit(0.0)),
            "block": block,
            "release": _release_slot(block * n_sources, quota, period),
            "deadline": _deadline_slot((block + 1) * n_sources - 1, quota, period),
            "slot": slot,
            "position": slot * block_size + col("rank") % block_size,
        }
    )


def _release_slot(block: Column, quota: Column, period: int) -> Column:
    return _integer_divide(block * period, quota)


def _deadline_slot(block: Column, quota: Column, period: int) -> Column:
    return _integer_divide((block + 1) * period + quota - 1, quota)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
