"""Tests for PII detection. All addresses, numbers and names are synthetic."""

import random
import re

import pytest

from panewright.llm.personal_data import find_personal_data
from tests.llm import support
from tests.llm.support import table

pytestmark = [pytest.mark.concurrent, pytest.mark.usefixtures("only_built_ins")]


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def by_rules(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_identifier_spans(found) -> list[tuple]:
    return sorted(
        (row.text[span.start : span.end], span.resembles)
        for row in found.collect()
        for span in row.spans
        if span.kind == "identifier"
    )


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        *"@@..--  +_()01a😀é\n",
        "255",
        "256",
        "0007",
        "9" * 12,
        "1.2.3",
        "a@b.c",
        "+1 (555) ",
    ]
    fragments += ["4111 1111 1111 1111", "4222222222222", "010-0199"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    result = find_personal_data(table(spark, enumerate([*texts, "a@b.c_d@e.f"])))
    support.assert_native_plan(result)
    rows = result.collect()
    assert {span.kind for row in rows for span in row.spans} >= set(RULES)
    for row in rows:
        assert [span[:3] for span in row.spans if span.kind in RULES] == by_rules(
            row.text
        )


def test_bootstraps_identifiers_from_seed_contexts(spark):
    local_numbers = [f"555-01{n}{n}" for n in range(8)]
    texts = [f"Please ring me on +1 555 010 {n:04} soon" for n in range(40)]
    texts += [f"😀 Or ring me on {number} later" for number in local_numbers]
    texts += [
        f"Switchboard extension: {number}"
        for number in [*local_numbers, "(020) 7946 0001"]
    ]
    texts += [f"Write to user{n}@example.org" for n in range(9)] + [
        "write to jo(at)example.org."
    ]
    texts += [f"Order number {n}77-1234 is late" for n in range(9)] + [
        "Order number 10.0.0.1"
    ]
    docs = table(spark, enumerate(texts))
    first_pass = sorted(
        [(number, "phone") for number in local_numbers * 2]
        + [("jo(at)example.org", "email")]
    )
    assert (
        collect_identifier_spans(find_personal_data(docs, iterations=1)) == first_pass
    )
    assert collect_identifier_spans(find_personal_data(docs)) == [
        ("(020) 7946 0001", "phone"),
        *first_pass,
    ]


def test_single_repeated_seed_does_not_create_pattern(spark):
    texts = ["mail to a@example.org"] * 50 + ["mail to building-42"]
    assert (
        collect_identifier_spans(find_personal_data(table(spark, enumerate(texts))))
        == []
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(
        ["a" * 300_000, "1-" * 200_000, "x@" + "y." * 100_000 + "z", "1.2.3.4"]
    )
    rows = [(1, None), (2, ""), (None, "a@b.c"), (3, "a@b.c"), (3, "a@b.c"), (3, "no")]
    rows += [(4, long_text), (5, "é a@b.c " * 20_000)]
    result = find_personal_data(
        support.with_conflicting_columns(table(spark, rows), "spans")
    ).collect()
    assert support.preserves_conflicting_columns(result)
    end = len(long_text)
    expected = {
        "a@b.c": [("email", 0, 5)],
        long_text: [("email", 700_002, end - 8), ("ip", end - 7, end)],
        rows[-1][1]: [("email", 8 * n + 2, 8 * n + 7) for n in range(20_000)],
    }
    assert len(result) == len(rows)
    assert all(
        [span[:3] for span in row.spans] == expected.get(row.text, []) for row in result
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(table(spark, [])).collect() == []
