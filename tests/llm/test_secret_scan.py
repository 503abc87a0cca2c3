"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string

import pytest

from panewright.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    extract_labelled_tokens,
)
from tests.llm import support
from tests.llm.support import table

pytestmark = [pytest.mark.concurrent, pytest.mark.usefixtures("only_built_ins")]

SAMPLES = "token string, is_random boolean"
PARTS = "get set user account name file reader writer table column index value stream event".split()

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def by_rules(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    return sorted(spans, key=lambda span: span[1])


def make_samples(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)

    def make_identifier() -> str:
        parts = rng.sample(PARTS, 5)
        return rng.choice(
            ["_".join(parts), parts[0] + "".join(map(str.title, parts[1:]))]
        )

    def make_key() -> str:
        return "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )

    return [
        (make(), make is make_key)
        for make in (make_identifier, make_key)
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        table(spark, [*make_samples(1, 3000), (None, True), ("x", None)], SAMPLES)
    )


def test_rule_spans_match_reference_regexes(spark, model):
    rng = random.Random(9)
    fragments = [
        *"\"':=  \n😀",
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
    ]
    fragments += ["ABCDEFGH", "0123456789ab", "x.y", "token=", "passwd: '"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(600)]
    result = find_secrets(table(spark, enumerate(texts)), model)
    support.assert_native_plan(result)
    rows = result.collect()
    assert {span.kind for row in rows for span in row.spans} >= set(RULES)
    for row in rows:
        assert [span for span in row.spans if span.kind in RULES] == by_rules(row.text)


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    docs = table(
        spark,
        [(f"é {token}.", label) for token, label in make_samples(2, 200)],
        SAMPLES,
    )
    result = find_secrets(docs, model, text_col="token").collect()
    detected = [
        row.spans == [("random", 2, len(row.token) - 1)]
        for row in result
        if row.is_random
    ]
    assert sum(detected) >= 190
    assert not any(row.spans for row in result if not row.is_random)


def test_labels_tokens_using_rules(spark):
    docs = support.with_conflicting_columns(
        table(spark, [(1, "use token = 'q8Zr41x' now"), (2, None)] * 2)
    )
    labelled = set(extract_labelled_tokens(docs).collect())
    assert labelled == {("q8Zr41x", True), ("use", False), ("now", False)}


def test_handles_edge_case_rows(spark, model):
    blob = "".join(random.Random(3).choices(string.ascii_letters, k=300_000))
    expected = {
        "secret=abcdef": [("assign", 0, 13)],
        "token=" + "ab" * 12: [("assign", 0, 30), ("hex", 6, 30)],
        blob + " " + "f" * 200_000: [("random", 0, 300_000), ("hex", 300_001, 500_001)],
        "passwd:123456 "
        * 20_000: [("assign", 14 * n, 14 * n + 13) for n in range(20_000)],
    }
    rows = [
        *enumerate([*expected, None, "", "secret=abcde"]),
        *[(None, "secret=abcdef")] * 2,
    ]
    result = find_secrets(
        support.with_conflicting_columns(table(spark, rows), "spans"), model
    ).collect()
    assert support.preserves_conflicting_columns(result)
    assert [row.spans for row in result] == [expected.get(text, []) for _, text in rows]


def test_empty_input_returns_no_rows_and_zero_log_ratios(spark):
    empty_df = table(spark, [])
    model = fit_randomness_model(extract_labelled_tokens(empty_df))
    assert not any(model.log_ratios)
    assert find_secrets(empty_df, model).collect() == []
