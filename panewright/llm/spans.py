"""Text span extraction using Spark built-ins.

A span is a struct of `kind`, `start` and `end`, with zero-based code point offsets and an exclusive
end. Spark returns regex matches without their positions, so offsets are computed as the cumulative
length of the matches and the gaps between them.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from panewright.llm.frames import bind

# Maximum characters of context taken from the gap on each side of a match.
CONTEXT_CHARS = 64

_STRIDE = 512


def find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with `value`, `before` and `after`.

    `pattern` must not match the empty string. A null text has no matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            _prefix_scan(offset_deltas, operator.add),
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def exclude_overlapping(spans: Column, exclusions: Column) -> Column:
    """Return the `spans` that overlap none of `exclusions`, using a single sweep-line pass."""

    def sweep(candidates: Column) -> Column:
        start_events = transform(
            exclusions, lambda span: array(span["start"], span["end"], lit(-1))
        )
        end_events = transform(
            candidates, lambda span, i: array(span["end"], lit(0), i)
        )

        def select_non_overlapping(events: Column) -> Column:
            max_ends = _prefix_scan(transform(events, lambda event: event[1]), greatest)
            ending_spans = transform(events, lambda event: get(candidates, event[2]))
            non_overlapping = zip_with(
                ending_spans,
                max_ends,
                lambda s, max_end: when(max_end <= s["start"], s),
            )
            return array_compact(non_overlapping)

        events = sort_array(concat(start_events, end_events))
        return when(
            size(candidates) > 0, bind(events, select_non_overlapping)
        ).otherwise(candidates)

    return bind(spans, sweep)


def bare(span: Column) -> Column:
    """Return the span with only its `kind`, `start` and `end` fields."""
    return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort `spans` by the integer sort keys that `key` returns for each span."""
    keyed = transform(
        spans, lambda s: struct(array(*key(s)).alias("key"), s.alias("span"))
    )
    return sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Format `spans` as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of a non-empty integer array with `combine`, starting from 0.

    Each append copies the array, so the scan runs in chunks, each seeded with the aggregate of
    the preceding chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return aggregate(items, array(initial).cast("array<int>"), append)

    def reduce_chunk(items: Column) -> Column:
        return aggregate(items, lit(0), lambda acc, item: combine(acc, item))

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), size(items), lit(_STRIDE))
        return transform(starts, lambda start: F.slice(items, start, _STRIDE))

    def scan_chunks(chunks: Column) -> Column:
        seeds = F.slice(scan(transform(chunks, reduce_chunk), lit(0)), 1, size(chunks))
        scanned = zip_with(
            chunks, seeds, lambda chunk, seed: F.slice(scan(chunk, seed), 2, _STRIDE)
        )
        return flatten(scanned)

    return bind(bind(values, split_into_chunks), scan_chunks)
