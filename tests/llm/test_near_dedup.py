import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from panewright.llm import frames, near_dedup
from panewright.llm.minhash import MinHash
from panewright.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import support
from tests.llm.support import mutate_words, connected_components, table, words

pytestmark = pytest.mark.concurrent


def shingle_set(text: str | None, width: int) -> set[tuple]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    )
    roots = connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), roots[i], i == roots[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def near_duplicate_corpus() -> list[str | None]:
    """Build clusters spanning the similarity threshold, chained edits, and edge-case texts."""
    rng = random.Random(5)
    texts = [words(rng, rng.randint(1, 80)) for _ in range(40)]
    for original in (words(rng, size) for size in (30, 100, 200)):
        texts += [mutate_words(rng, original, rng.randint(0, 7)) for _ in range(40)]
    variant = words(rng, 120)
    texts += [variant := mutate_words(rng, variant, 2) for _ in range(25)]
    rng.shuffle(texts)
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\v",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\x1cb",
    ]
    edge_cases += ["x x x", "x x"]
    at_threshold = [
        "p q r s t u",
        "p q r s t",
        "p q r s",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8",
    ]
    return [*map(" ".join, texts), *edge_cases, *at_threshold]


def test_bigram_shingle_clusters_match_brute_force(spark):
    texts = near_duplicate_corpus()
    result = find_near_duplicates(
        table(spark, enumerate(texts)), MinHash(shingle_words=2)
    )
    assert sorted(result.collect()) == brute_force_dedup(texts, 2)


def test_finds_all_duplicates_with_small_tiles_cells_and_batches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 6)
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", 1000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    texts = near_duplicate_corpus()
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 17)
    try:
        result = find_near_duplicates(table(spark, enumerate(texts))).collect()
    finally:
        spark.conf.unset(config_key)
    assert sorted(result) == brute_force_dedup(texts, 5)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rng = random.Random(1)
    long_doc = words(rng, 150_000)
    rows = [
        (1, " ".join(long_doc)),
        (2, " ".join(mutate_words(rng, long_doc, 500))),
        (3, " ".join(long_doc[:75_000] + words(rng, 75_000))),
        *[(4, "the same row again")] * 3,
        (5, "The  same row again"),
        (6, "one text"),
        (6, "another text"),
        (7, None),
        (8, None),
        (9, ""),
        (None, "no id"),
    ]
    docs = support.with_conflicting_columns(
        table(spark, rows), "kept", "n_rows", "component_id"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == [1, 3, 4, 6, 7, 8, 9]
    assert support.preserves_conflicting_columns(deduped.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_collision_rate_estimates_jaccard_similarity():
    tokens = words(random.Random(2), 4000)
    minhash = MinHash(shingle_words=1, coordinates=512)
    texts = [" ".join(tokens[:3000]), " ".join(tokens[1000:])]
    (batch,) = minhash.sign([pa.array(texts)])
    left, right = batch.field("signature").to_pylist()
    assert sum(a == b for a, b in zip(left, right)) / 512 == pytest.approx(
        0.5, abs=0.08
    )


def test_min_collisions_is_derived_from_miss_rate():
    assert (
        MinHash(miss_rate=1e-12).min_collisions < MinHash().min_collisions < 0.8 * 128
    )
    assert MinHash(similarity=1).min_collisions == 128
