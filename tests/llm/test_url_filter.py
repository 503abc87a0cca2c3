"""Tests for URL rule mining and classification. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from panewright.llm.queries import SITE_RULES
from panewright.llm.url_filter import (
    SiteRule,
    classify_urls,
    mine_rules,
    generate_weak_labels,
)
from tests.llm import support
from tests.llm.support import table

pytestmark = [pytest.mark.concurrent, pytest.mark.usefixtures("only_built_ins")]

LABELLED_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id long, url string"


def labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) rows with a small amount of label noise.

    A URL is blocked if it has a `casino` host, or a `free` host and a `prize` path.
    """
    rng, rows = random.Random(seed), []
    for n in range(count):
        host = rng.sample(["casino", "free", "news", "shop", "wiki", "blog", "town"], 2)
        path = rng.choice(["prize", "about", "help"])
        blocked = "casino" in host or ("free" in host and path == "prize")
        rows.append(
            (f"https://{'-'.join(host)}.test/{path}/{n}", blocked or n % 97 == 96)
        )
    return rows


def tokens(url: str) -> list[str]:
    host, path = url.split("/")[2:4]
    return sorted(
        [*(f"host:{word}" for word in re.split("[.-]", host)), f"path:{path}"]
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [*labelled_urls(1, 600) * 2, (None, True), ("https://casino.test/", None)]
    return mine_rules(
        support.with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)),
        min_support=0.02,
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, blocked in labelled_urls(1, 600):
        for itemset in (
            c for size in range(1, 5) for c in combinations(tokens(url), size)
        ):
            total_counts[itemset] += 1
            blocked_counts[itemset] += blocked
    confident = [
        c
        for c, count in blocked_counts.items()
        if count >= 12 and count / total_counts[c] >= 0.95
    ]
    minimal = [
        c for c in confident if not any(set(other) < set(c) for other in confident)
    ]
    assert sorted(minimal) == [("host:casino",), ("host:free", "path:prize")]
    actual = {
        tuple(rule.tokens): (rule.confidence, rule.support) for rule in mined.collect()
    }
    assert actual == {
        c: (blocked_counts[c] / total_counts[c], blocked_counts[c] / 600)
        for c in minimal
    }


def test_mined_rules_classify_unseen_urls(spark, mined):
    classified_df = classify_urls(
        table(spark, labelled_urls(2, 90), LABELLED_SCHEMA), [], mined
    )
    support.assert_native_plan(classified_df)
    assert all(
        (row.verdict == "block") == row.blocked for row in classified_df.collect()
    )


def test_classification_prioritizes_site_rules_and_handles_edge_case_urls(spark, mined):
    long_path = "/" + "x/" * 100_000 + "prize"
    cases = {
        "HTTP://WWW.Example.NET/en/A?q#f": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "x://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/a\nb://c": (
            "example.com",
            "/de/a\nb://c",
            "example.com/de/",
            "block",
        ),
        "x://example.net?/": ("example.net", "", None, "allow"),
        "x://É.internet:80/": ("É.internet:80", "/", None, "allow"),
        "x://casino.org/#/fr/": ("casino.org", "/", None, "block"),
        f"x://free.org{long_path}": ("free.org", long_path, None, "block"),
        **dict.fromkeys(["casino.net/", "", None], ("", "", None, "allow")),
    }
    rows = [*enumerate(cases), *[(None, "x://casino.org/#/fr/")] * 2]
    pages_df = support.with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "verdict"
    )
    classified = classify_urls(pages_df, SITE_RULES, mined).collect()
    assert len(classified) == len(rows)
    assert support.preserves_conflicting_columns(classified)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == cases


def test_weak_labels_apply_site_rules_before_host_keywords(spark):
    rules = [SiteRule("block", "b"), SiteRule("allow", "b"), SiteRule("allow", "a")]
    urls = ["x://b/", "x://ads.a/", "x://ads.c/", "x://roads.c/ads", None]
    labels = generate_weak_labels(
        table(spark, enumerate(urls), PAGES_SCHEMA), rules, ["ads"]
    ).collect()
    assert [row.blocked for row in labels] == [True, False, True, False, False]


def test_long_urls_with_shared_tokens_avoid_combinatorial_explosion(spark):
    path = support.words(random.Random(1), 60)
    rows = [(f"x://a/{'/'.join(path)}/{n}", True) for n in range(9)]
    actual = [
        rule.tokens
        for rule in mine_rules(table(spark, rows, LABELLED_SCHEMA)).collect()
    ]
    assert sorted(actual) == sorted(
        [["host:a"], *([f"path:{word}"] for word in set(path))]
    )


def test_support_and_confidence_use_all_tokens_of_long_urls(spark):
    counts = {
        ("free/prize", True): 6,
        ("gift/card", True): 6,
        ("red/hot", True): 60,
        ("red/hot/free/prize", False): 10,
        ("red/hot/gift/card", True): 4,
        **{(word, False): 30 for word in ("free", "prize", "gift", "card")},
    }
    rows = [
        (f"x:///{path}/{n}", blocked)
        for (path, blocked), count in counts.items()
        for n in range(count)
    ]
    rules_df = mine_rules(table(spark, rows, LABELLED_SCHEMA), max_tokens=2).drop(
        "anchor"
    )
    cross_pairs = [
        [f"path:{a}", f"path:{b}"] for a in ("card", "gift") for b in ("hot", "red")
    ]
    assert sorted(rules_df.collect()) == [
        (["path:card", "path:gift"], 1.0, 10 / len(rows)),
        *((pair, 1.0, 4 / len(rows)) for pair in cross_pairs),
    ]


def test_finds_jointly_predictive_tokens_in_long_urls(spark):
    base_url = "x:///" + "/".join(support.words(random.Random(2), 40))
    counts = {
        (f"{base_url}/free/prize", True): 20,
        **{(f"{base_url}/{word}", False): 5 for word in ("free", "prize")},
        **{(f"x:///{word}", False): 50 for word in ("free", "prize")},
    }
    rows = [
        (f"{url}/{n}", blocked)
        for (url, blocked), count in counts.items()
        for n in range(count)
    ]
    rules_df = mine_rules(table(spark, rows, LABELLED_SCHEMA)).drop("anchor")
    assert rules_df.collect() == [(["path:free", "path:prize"], 1.0, 20 / len(rows))]


@pytest.mark.parametrize("max_tokens", [2, 8])
def test_both_search_strategies_match_brute_force(spark, max_tokens):
    rng = random.Random(3)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for n in range(200):
        path = sorted(rng.sample("abcdefghij", rng.randint(1, 6)))
        blocked = {"a", "b", "c"} <= set(path) or "j" in path or rng.random() < 0.3
        rows.append((f"x:///{'/'.join(path)}/{n}", blocked))
        for itemset in (c for size in range(1, 7) for c in combinations(path, size)):
            total_counts[itemset] += 1
            blocked_counts[itemset] += blocked
    confident = [
        c
        for c, count in blocked_counts.items()
        if count >= 3 and count / total_counts[c] >= 0.95
    ]
    minimal = [
        c for c in confident if not any(set(other) < set(c) for other in confident)
    ]
    rules = mine_rules(
        table(spark, rows, LABELLED_SCHEMA), max_tokens=max_tokens
    ).collect()
    expected = [[f"path:{word}" for word in itemset] for itemset in sorted(minimal)]
    assert sorted(rule.tokens for rule in rules) == expected


def test_empty_input_returns_no_rules_or_rows(spark):
    rules_df = mine_rules(table(spark, [], LABELLED_SCHEMA))
    assert (
        classify_urls(table(spark, [], PAGES_SCHEMA), SITE_RULES, rules_df).collect()
        == []
    )
    page_df = table(spark, [(1, "x://casino/")], PAGES_SCHEMA)
    assert classify_urls(page_df, [], rules_df).first().verdict == "allow"
