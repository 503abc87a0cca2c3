import os
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from panewright.llm import bpe
from panewright.llm.merges import MergeTable
from panewright.llm.vocabulary import Vocabulary
from tests.llm import support
from tests.llm.support import table

pytestmark = pytest.mark.concurrent

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "It's 2024!!! WE'LL see... 'tis",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "ΟΔΟΣ İstanbul Cafe\u0301 ﬁn ß \u0301 日本語 👩‍👩‍👧 x\x1cy\x85z\xa0\0",
    "a" * 1001 + " " + "ab" * 500 + " " + "!" * 777,
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.load(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_round_trip(
    name: str, texts: list[str]
) -> tuple[list[list[int]], list[str]]:
    tokenizer = both(name)[1]
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    return ids, tokenizer.decode_batch(ids, skip_special_tokens=False)


def assert_matches_reference(name: str, texts: list[str]) -> None:
    vocabulary = both(name)[0]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert (
        ids.to_pylist(),
        vocabulary.decode(ids).to_pylist(),
    ) == reference_round_trip(name, texts)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_edge_cases_and_single_code_points_match_reference(name):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 257)]
    assert_matches_reference(
        name, EDGE_CASE_TEXTS + [f"a{c}B {c} '{c}" for c in map(chr, code_points)]
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=60, database=None)
@given(texts=st.lists(st.text() | st.text("aeinst' .Σ\n"), min_size=1, max_size=8))
def test_arbitrary_texts_match_reference(name, texts):
    assert_matches_reference(name, texts)


def test_equal_pairs_merge_left_to_right_within_word_boundaries():
    merges = MergeTable.of([(0, 0, 1), (1, 0, 2)])
    tokens, counts = merges.apply(np.zeros(9, np.int32), np.array([1, 3, 5]))
    assert (tokens.tolist(), counts.tolist()) == ([0, 2, 1, 2], [1, 1, 2])


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="must come after"):
        MergeTable.of([(1, 0, 2), (0, 0, 1)])


def test_encodes_every_row_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, None, "long text " * 500_000 + "ends"]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    docs_df = support.with_conflicting_columns(table(spark, rows), "decoded")
    actual = bpe.encode_and_decode(docs_df, tokenizer_path(WORDS)).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert support.preserves_conflicting_columns(actual)
    for row, ids, decoded in zip(
        actual, *reference_round_trip(WORDS, [text or "" for _, text in rows])
    ):
        assert row.packed_ids == struct.pack(f"<{len(ids)}I", *ids)
        assert (row.n_tokens, row.decoded) == (len(ids), decoded)


def test_byte_level_round_trip_is_lossless(spark):
    docs_df = table(spark, enumerate(EDGE_CASE_TEXTS))
    actual = bpe.decode(
        bpe.encode(docs_df, tokenizer_path(BYTES)), tokenizer_path(BYTES)
    ).collect()
    assert [row.decoded for row in actual] == EDGE_CASE_TEXTS


def test_null_and_unknown_ids_are_skipped(spark):
    df = table(
        spark, [(None,), ([],), ([64, None, 10**6, -1, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer_path(BYTES)).collect()] == [
        "",
        "",
        "ab",
    ]


def test_invalid_bytes_are_replaced(spark):
    # The text deliberately contains invalid UTF-8.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert bpe.encode_and_decode(docs_df, tokenizer_path(BYTES)).select(
        "decoded"
    ).first() == ("a\ufffdb",)


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode_and_decode(table(spark, []), tokenizer_path(WORDS)).collect() == []
    )
