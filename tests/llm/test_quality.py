import random
import tracemalloc

import numpy as np
import pytest

from panewright.llm.quality import (
    N_TERMS,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tests.llm import support
from tests.llm.support import table, words

LABELS_SCHEMA = "doc_id long, quality int"


def make_corpus(count: int) -> list[tuple[int, str, int]]:
    """Generate labelled synthetic documents: plain prose and three kinds of low-quality text."""
    rng = random.Random(6)
    formatters = [lambda w: " ".join(w).capitalize() + "."] * 3
    formatters += [
        lambda w: "!! ".join(w).upper(),
        " | ".join,
        lambda w: " ".join(w[:1] * len(w)),
    ]
    token_lists = (words(rng, rng.randint(20, 90)) for _ in range(count))
    return [
        (n, formatters[n % 6](tokens), int(n % 6 < 3))
        for n, tokens in enumerate(token_lists)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_corpus(300)
    labels = [(n, label) for n, _, label in rows[:200]] + [
        (1, 1),
        (201, None),
        (None, 0),
        (999, 0),
    ]
    docs = support.with_conflicting_columns(
        table(spark, [row[:2] for row in rows] + [rows[0][:2]]), "label"
    )
    return fit_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), max_examples=150
    )


def test_classifies_held_out_documents(spark, model):
    rows = make_corpus(300)[200:]
    scored = score_quality(table(spark, [row[:2] for row in rows]), model).collect()
    assert len(model.labels) == 150
    assert [int(row.score >= 0.3) for row in scored] == [label for _, _, label in rows]


def test_fit_does_not_collect_raw_examples_to_driver(spark):
    rows = make_corpus(4000)
    docs = table(spark, [row[:2] for row in rows])
    labels = table(spark, [row[::2] for row in rows], LABELS_SCHEMA)
    fit_quality_model(docs, labels, max_examples=5)
    tracemalloc.start()
    try:
        model = fit_quality_model(docs, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.labels.tolist() == [label for _, _, label in rows]
    assert peak_bytes < len(rows) * N_TERMS * np.float32().nbytes


def test_votes_are_cosine_weighted_and_include_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0, 1], [-1, 0]])
    model = QualityModel(
        np.empty(0), np.empty(0), examples, np.array([1.0, 0, 1, 0, 0])
    )
    scores = model.vote(np.array([[1.0, 0], [0, 0]]), neighbours=2, sharpness=1)
    assert scores.tolist() == pytest.approx([1.6 / 2.2, 0.4])


def test_handles_edge_case_rows(spark, model, tiny_arrow_batches):
    prose = make_corpus(4)[0][1]
    spam = make_corpus(4)[3][1]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, "x"),
        (5, prose),
        (5, prose),
        (None, prose),
    ]
    rows.append((6, prose * 20 + spam * 20_000))
    scored = score_quality(
        support.with_conflicting_columns(table(spark, rows), "score"), model
    ).collect()
    scores = [row.score for row in scored]
    assert support.preserves_conflicting_columns(scored)
    assert scores[:3] == [model.labels.mean()] * 3
    assert 0 <= scores[3] <= 1
    assert scores[4] == scores[5] == scores[6] > 0.9 > 0.1 > scores[7]


def test_score_defaults_to_half_without_training_examples(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_quality(table(spark, []), model).collect() == []
    assert score_quality(table(spark, [(1, "text")]), model).first().score == 0.5


def test_score_filter_evaluates_udf_once_without_shuffle(spark, model):
    filtered = score_quality(table(spark, [(1, "text")]), model).where("score > 0.3")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
