import math
from collections import Counter
from fractions import Fraction

import pytest

from panewright.llm import mixing
from panewright.llm.mixing import (
    TargetWeights,
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from tests.llm import support
from tests.llm.support import table

pytestmark = [pytest.mark.concurrent, pytest.mark.usefixtures("only_built_ins")]

SCHEMA = "doc_id long, source string"


def make_corpus(spark, sizes: dict):
    return table(spark, enumerate(Counter(sizes).elements()), SCHEMA)


def reference_schedule(weights: dict, sizes: dict, block_size: int) -> list[tuple]:
    """Return (source, release, deadline) per position until a source cannot fill its block."""
    shares = {
        source: Fraction(w, sum(weights.values())) for source, w in weights.items()
    }
    block_counts, schedule = Counter(), []
    while True:
        release = {
            s: math.floor(block_counts[s] / share) for s, share in shares.items()
        }
        deadline = {
            s: math.ceil((block_counts[s] + 1) / share) for s, share in shares.items()
        }
        source = min(
            (s for s in shares if release[s] <= block_counts.total()), key=deadline.get
        )
        remaining = sizes[source] - block_counts[source] * block_size
        schedule += [(source, release[source], deadline[source])] * min(
            remaining, block_size
        )
        block_counts[source] += 1
        if remaining < block_size:
            return schedule


@pytest.mark.parametrize("block_size", [1, 4])
def test_schedule_matches_sequential_reference(spark, block_size):
    # Sorting by deadline alone would let the heavy source run several blocks ahead here.
    weights = {"heavy": 31, "b": 7, None: 3, **dict.fromkeys("cdefgh", 1)}
    sizes = {"heavy": 900, "b": 150, None: 90, **dict.fromkeys("cdefgh", 25)}
    scheduled = schedule_sources(
        make_corpus(spark, sizes), TargetWeights(weights), block_size=block_size
    )
    support.assert_native_plan(scheduled)
    rows = scheduled.orderBy("position").collect()
    selected = [row for row in rows if row.selected]
    assert len({row.position for row in rows}) == sum(sizes.values())
    assert [row.position for row in selected] == list(range(len(selected)))
    expected = reference_schedule(weights, sizes, block_size)
    assert [(row.source, row.release, row.deadline) for row in selected] == expected
    counts = Counter()
    for length, row in enumerate(selected, 1):
        counts[row.source] += 1
        assert all(
            abs(counts[s] * 47 - length * w) < 47 * block_size
            for s, w in weights.items()
        )


def test_schedule_is_independent_of_slicing_and_partitioning(spark, monkeypatch):
    docs = make_corpus(spark, {"a": 300, "b": 200})
    targets = TargetWeights({"a": 2, "b": 4})
    baseline = sorted(schedule_sources(docs, targets).collect())
    monkeypatch.setattr(mixing, "MIN_SLICES", 4)
    assert sorted(schedule_sources(docs.repartition(5), targets).collect()) == baseline
    assert sorted(schedule_sources(docs, targets, seed=1).collect()) != baseline


def test_temperature_weights_cover_all_sources_and_respect_max_boost(spark):
    docs = make_corpus(
        spark, {"large": 784, "small": 196, None: 16, **dict.fromkeys("wxyz", 1)}
    )
    targets = compute_temperature_weights(docs, resolution=500)
    expected = {None: 32, "large": 560, "small": 280, **dict.fromkeys("wxyz", 2)}
    assert dict(targets.collect()) == expected


@pytest.mark.parametrize("block_size", [1, 2])
def test_many_small_sources_meet_target_shares_and_deadlines(spark, block_size):
    sizes = {"hot": 10_000, **{f"site {n}": (1, 4, 9)[n % 3] for n in range(4500)}}
    docs = make_corpus(spark, sizes)
    total_weight = sum(map(math.sqrt, sizes.values()))
    targets = compute_temperature_weights(docs, max_boost=10)
    rows = schedule_sources(docs, targets, block_size=block_size).collect()
    assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
    expected = {
        source: math.sqrt(size) / total_weight for source, size in sizes.items()
    }
    assert {row.source: row.target_share for row in rows} == pytest.approx(
        expected, rel=0.1
    )
    weights = dict(targets.collect())
    period = sum(weights.values())
    for row in rows:
        stride = Fraction(period, weights[row.source])
        assert math.floor(row.block * stride) == row.release <= row.slot
        assert math.ceil((row.block + 1) * stride) == row.deadline > row.slot
    positions = sorted(row.position for row in rows if row.selected)
    assert positions == list(range(len(positions)))


def test_mix_includes_tiny_source(spark):
    docs = make_corpus(spark, {"a": 10_000, "b": 10_000, "tiny": 3})
    mixed = mix_sources(docs, compute_temperature_weights(docs))
    assert mixed.where("source = 'tiny'").count() == 3


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", ""),
        (2, "pooled", "long " * 10**6),
    ]
    rows += [(3, None, "x"), (4, "unwanted", "x")]
    docs = support.with_conflicting_columns(
        table(spark, rows, f"{SCHEMA}, text string"), "slot", "document"
    )
    targets = TargetWeights({"a": 1, "absent": 5, "unwanted": 0}, others=1)
    mixed = mix_sources(docs, targets)
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    assert [row.source == "a" for row in mixed.collect()] == [
        True,
        False,
        True,
        False,
        True,
    ]
    scheduled = schedule_sources(docs, targets).collect()
    assert support.preserves_conflicting_columns(scheduled)
    assert [(row.doc_id, row.slot) for row in scheduled if not row.selected] == [
        (4, None)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, {})
    assert mix_sources(docs, compute_temperature_weights(docs)).collect() == []


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}, {"a": 10_000, "b": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        schedule_sources(make_corpus(spark, {"a": 1, "b": 1}), TargetWeights(weights))
