"""The corpus queries on the shared tables, and the pipeline."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panewright.llm import queries, queries_sql
from tests.llm import support, test_bpe, test_personal_data, test_secret_scan
from tests.llm.support import table
from tests.support import assert_results_equal, data_dir, run_sql

pytestmark = pytest.mark.concurrent

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def shared_data_dir() -> str:
    return str(data_dir("sf0.01"))


def column(data_path: str, table_name: str, column_name: str) -> dict:
    arrow_table = pq.read_table(f"{data_path}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", ["block_max_top_k", "minhash_near_dedup"])
def test_query_matches_reference_sql(spark, name):
    data_path = shared_data_dir()
    expected = run_sql(getattr(queries_sql, name.upper()), data_path)
    assert_results_equal(getattr(queries, name)(spark, data_path), expected)


def test_nearest_neighbour_recall_is_at_least_90_percent(spark):
    data_path = str(data_dir("sf0.1"))
    vectors = column(data_path, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    nearest = {
        q: ids[np.argsort(-(matrix @ vectors[q]))] for q in vectors if q % 20 == 0
    }
    expected = {
        (q, n) for q, ranked in nearest.items() for n in ranked[ranked != q][:20]
    }
    actual = (
        queries.multi_index_neighbours(spark, data_path)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(expected & set(actual)) >= 0.9 * len(expected)


def test_token_checksums_match_reference_tokenizer(spark):
    data_path = shared_data_dir()
    texts = column(data_path, "documents", "text")
    encoded = test_bpe.reference_round_trip(test_bpe.WORDS, list(texts.values()))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(decoded.encode()),
        )
        for doc_id, ids, decoded in zip(texts, *encoded)
    ]
    assert sorted(queries.bpe_round_trip(spark, data_path).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "query, plain",
    [
        (queries.personal_data_spans, test_personal_data),
        (queries.secret_spans, test_secret_scan),
    ],
)
def test_span_report_contains_all_rule_spans_and_few_extras(spark, query, plain):
    data_path = shared_data_dir()
    texts = column(data_path, "documents", "text")
    rows = query(spark, data_path).collect()
    n_rows_with_extras = 0
    for row in rows:
        expected = plain.by_rules(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        counts = Counter(kind for kind, _, _ in expected)
        assert [row[f"n_{kind}"] for kind in plain.RULES] == [
            counts[kind] for kind in plain.RULES
        ]
        assert row.base_sha256 == sha256(",".join(serialized).encode())
        assert set(serialized) <= set(row.spans.split(","))
        n_rows_with_extras += row.spans != ",".join(serialized)
    assert len(rows) == len(texts)
    assert n_rows_with_extras <= len(rows) / 500


def test_quality_predictions_are_accurate_on_held_out_split(spark):
    data_path = shared_data_dir()
    labels = column(data_path, "labels", "quality")
    rows = queries.neighbour_quality(spark, data_path).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )


def test_url_verdicts_and_source_mix_cover_all_input_rows(spark):
    data_path = shared_data_dir()
    verdicts = queries.url_verdicts(spark, data_path).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        column(data_path, "pages", "url")
    )
    assert {row.verdict for row in verdicts if row.rule is None} == {"allow", "block"}
    scheduled = queries.fair_source_mix(spark, data_path).collect()
    assert sorted(row.doc_id for row in scheduled) == sorted(
        column(data_path, "documents", "source")
    )


def test_pipeline_drops_low_quality_and_duplicates_but_retains_most_documents(spark):
    data_path = shared_data_dir()
    texts = column(data_path, "documents", "text")
    labels = column(data_path, "labels", "quality")
    rows = corpus_pipeline.run(spark, data_path).collect()
    assert len({texts[row.doc_id] for row in rows}) == len(rows) > 0.6 * len(texts)
    assert np.mean([labels[row.doc_id] for row in rows if row.doc_id in labels]) >= 0.99
    assert all(len(row.packed_ids) == 4 * row.n_tokens > 0 for row in rows)


def test_dedup_stages_remove_duplicate_with_few_edits_per_line(spark):
    # Both the original text and its near-duplicate are synthetic.
    rng = random.Random(4)
    original = [support.words(rng, length) for length in (10, 18, 25, 40, 93)]
    variant = [support.mutate_words(rng, line, 2) for line in original]
    texts = ["\n".join(map(" ".join, lines)) for lines in (original, variant)]
    docs = table(spark, enumerate(texts))
    for name in ("line_dedup", "near_dedup"):
        docs = dict(corpus_pipeline.STAGES)[name](spark, docs, shared_data_dir())
    assert docs.collect() == [(0, texts[0])]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    data_path = shared_data_dir()
    rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        (None, "no id", "en", "a", 5),
    ]
    rows += [(-4, "first\nsecond", "en", "a", 12)] * 2 + [
        (-3, "first\nthird", None, None, 11)
    ]
    rows += [(-6, "long " * 10**5, "en", None, 1), (-5, "long " * 10**5, "en", None, 1)]
    input_counts = Counter(row[0] for row in rows)
    expected = {
        "line_dedup": input_counts - Counter([-5]),
        "near_dedup": input_counts - Counter([-5, -4, None]),
    }

    stage = dict(corpus_pipeline.STAGES)[name]
    docs = support.with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "n_lines", "position"
    )
    output_df = stage(spark, docs, data_path)
    result = output_df.collect()
    assert Counter(row.doc_id for row in result) == expected.get(name, input_counts)
    if name != "tokenize":
        assert output_df.dtypes == docs.dtypes
        assert support.preserves_conflicting_columns(result)
    if name == "line_dedup":
        assert [(row.text, row.n_chars) for row in result if row.doc_id == -3] == [
            ("third", 5)
        ]
    assert stage(spark, docs.limit(0), data_path).collect() == []
