"""URL filtering with site rules and association rules mined from labelled URLs. Built-ins only.

FP-growth finds the itemsets of URL tokens that are frequent among blocked URLs. The minimal
itemsets that predict a block with enough confidence become rules. Each rule is indexed by its
rarest token, so a URL is checked only against the rules indexed by one of its tokens.

FP-growth enumerates every frequent itemset, and their number doubles with each token in a URL. For
long URLs, a level-wise search finds the same rules by extending only viable candidates.
"""

import math
import string
from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from panewright.functions.general import evaluate_once
from panewright.llm.frames import (
    Workspace,
    bind,
    hint_lookup_join,
    materialize,
    spread,
    with_lookup_columns,
)

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = "array<struct<anchor: string, tokens: array<string>, confidence: double, support: double>>"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z.

    Returns an empty string if there is no host.
    """
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split host, path and query into distinct lowercase alphabetic tokens, e.g. `host:casino`."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = regexp_extract_all(lower(_part(url, group_index)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def generate_weak_labels(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    host_words: Iterable[str],
    *,
    url_col: str = "url",
) -> DataFrame:
    """Generate weak labels (`url`, `blocked`) for crawls without reviewed URLs.

    A matching site rule takes precedence. Other URLs are blocked if a host token is in `host_words`.
    """
    url = col(url_col)
    blocked_tokens = lit([f"host:{word}" for word in host_words]).cast("array<string>")
    blocked_by_rule = _match_site_rule(url, rules)["verdict"] == BLOCK
    is_blocked = coalesce(
        blocked_by_rule, arrays_overlap(tokenize_url(url), blocked_tokens)
    )
    return pages.select(url.alias("url"), is_blocked.alias("blocked"))


def mine_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 3,
    min_confidence: float = 0.95,
    max_tokens: int = 8,
    url_col: str = "url",
    label_col: str = "blocked",
) -> DataFrame:
    """Mine block rules (`anchor`, `tokens`, `confidence`, `support`) from distinct labelled URLs.

    A rule's tokens must co-occur with the blocked label in at least a `min_support` fraction of all
    URLs, and in at least `min_count` URLs. Nothing is sampled or truncated, and every minimal
    itemset that meets `min_confidence` becomes a rule. `max_tokens` does not affect the result: if
    any URL has more frequent tokens than that, a level-wise search is used instead of FP-growth.

    Rows with a null URL or label are ignored. The result is empty if no URLs are blocked.
    """
    spark, url = labelled.sparkSession, col(url_col)
    examples = labelled.select(
        url.alias("url"), col(label_col).cast("boolean").alias("blocked")
    )
    with Workspace(spark) as workspace:
        examples = workspace.save(spread(examples.dropna().distinct(), "url"))
        n_examples = examples.count()
        min_support_count = max(min_count, math.ceil(min_support * n_examples))
        baskets = workspace.save(
            _build_baskets(examples, min_support_count, min_confidence, workspace)
        )
        n_baskets = baskets.count()
        if n_baskets < min_support_count:
            return spark.range(0).select(inline(array().cast(_RULES_SCHEMA)))

        if baskets.where(size(array_remove("items", BLOCK)) > max_tokens).isEmpty():
            fp_growth = FPGrowth(
                minSupport=(min_support_count - 0.5) / n_baskets,
                minConfidence=min_confidence,
            )
            block_rules = fp_growth.fit(baskets).associationRules.where(
                col("consequent")[0] == BLOCK
            )
            candidates = block_rules.select(sort_array("antecedent").alias("tokens"))
        else:
            candidates = _mine_minimal_itemsets(
                baskets, min_support_count, min_confidence, workspace
            )
        token_counts = (
            baskets.select(explode("items").alias("anchor")).groupBy("anchor").count()
        )
        postings = candidates.withColumn("anchor", explode("tokens")).join(
            token_counts, "anchor"
        )
        rarest_token = F.min(struct("count", "anchor"))["anchor"].alias("anchor")
        candidates = workspace.save(postings.groupBy("tokens").agg(rarest_token))
        scored_rules = _measured(candidates, examples, n_examples)
        rules = workspace.save(scored_rules.where(col("confidence") >= min_confidence))

        subset_pairs = _join_matching_rules(
            rules.select(col("tokens").alias("present")), rules
        )
        redundant_rules = subset_pairs.where(size("tokens") < size("present")).select(
            "present"
        )
        minimal_rules = rules.join(redundant_rules.toDF("tokens"), "tokens", "anti")
        return materialize(
            minimal_rules.select("anchor", "tokens", "confidence", "support")
        )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `mined_rule` columns to `pages`.

    The longest matching site rule takes precedence, with ties resolved to block. If none matches,
    a URL is blocked when it contains all tokens of a mined rule. `mined_rule` is the matching mined
    rule with the highest confidence, with ties broken by support, then reverse alphabetical order.

    URLs are matched without truncation. A URL that is null or lacks `://` has an empty host and
    path and is allowed. Duplicate rows are preserved.
    """
    url = col(url_col)
    urls = pages.select(url.alias("url"), tokenize_url(url).alias("present"))
    best_rule = F.max(struct("confidence", "support", "tokens"))["tokens"]
    matches = materialize(
        _join_matching_rules(urls, mined_rules)
        .groupBy("url")
        .agg(array_join(best_rule, " ").alias("tokens"))
    )

    def build_output_columns(mined_match: Column) -> dict[str, Column]:
        site_rule = _match_site_rule(url, site_rules)
        mined_verdict = when(mined_match.isNull(), ALLOW).otherwise(BLOCK)
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": site_rule["name"],
            "verdict": coalesce(site_rule["verdict"], mined_verdict),
            "mined_rule": mined_match["tokens"],
        }

    return with_lookup_columns(
        pages, url, matches, build_output_columns, 96 + length(concat("url", "tokens"))
    )


def _part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _match_site_rule(url: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the longest matching rule, including its `name` and `verdict`, or null if none."""
    longest_first = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    table = array(*(struct(*map(lit, (*r, r.host + r.path))) for r in longest_first))
    schema = "array<struct<verdict: string, host: string, path: string, name: string>>"

    def find_longest_match(host_and_path: Column) -> Column:
        def is_match(rule: Column) -> Column:
            in_domain = host_and_path[0].endswith(concat(lit("."), rule["host"]))
            return in_domain & host_and_path[1].startswith(rule["path"])

        return get(F.filter(table.cast(schema), is_match), 0)

    return bind(
        array(concat(lit("."), extract_host(url)), extract_path(url)),
        find_longest_match,
    )


def _build_baskets(
    examples: DataFrame,
    min_support_count: int,
    min_confidence: float,
    workspace: Workspace,
) -> DataFrame:
    """Build `items` baskets from each example's frequent tokens, plus `BLOCK` if it is blocked.

    A token is frequent if it occurs in at least `min_support_count` blocked URLs. A token that
    meets `min_confidence` alone cannot be part of a larger minimal rule, so it gets its own basket.
    """
    tokens = examples.withColumn("token", explode(tokenize_url(col("url"))))
    n_blocked = count_if("blocked")
    token_counts = tokens.groupBy("token").agg(
        n_blocked.alias("blocks"), count("*").alias("uses")
    )
    frequent = workspace.save(token_counts.where(col("blocks") >= min_support_count))
    tokens = tokens.join(hint_lookup_join(frequent, 64 + length("token")), "token")
    confidence = col("blocks") / col("uses")
    tokens = tokens.withColumn(
        "alone", when(confidence >= min_confidence, col("token"))
    )
    items = array_append(collect_list("token"), when(col("blocked"), BLOCK))
    baskets = tokens.groupBy("url", "blocked", "alone").agg(
        array_compact(items).alias("items")
    )
    return baskets.select("items")


def _mine_minimal_itemsets(
    baskets: DataFrame,
    min_support_count: int,
    min_confidence: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the sorted `tokens` of every minimal itemset with enough support and confidence.

    An itemset is extended while it is frequent but below `min_confidence`, and each of its tokens
    excludes an allowed URL. A token that excludes none can be dropped from any superset without
    lowering confidence, so tokens that always co-occur are never combined.
    """
    tokens = col("tokens")
    suffix = col("rest")
    is_blocked = array_contains("items", BLOCK)
    grouped_baskets = baskets.groupBy(
        sort_array(array_remove("items", BLOCK)).alias("rest")
    )
    projected_baskets = grouped_baskets.agg(
        count_if(is_blocked).alias("blocks"), count_if(~is_blocked).alias("allows")
    )
    projected_baskets = projected_baskets.withColumn(
        "tokens", array().cast("array<string>")
    )
    is_confident = col("blocks") / (col("blocks") + col("allows")) >= min_confidence
    rules = frontier = None
    while True:
        projected_baskets = spread(workspace.save(projected_baskets), "tokens", "rest")
        candidates = projected_baskets.select(
            "*", posexplode(suffix).alias("at", "token")
        ).select(
            array_append(tokens, col("token")).alias("tokens"),
            F.slice(suffix, col("at") + 2, size(suffix)).alias("rest"),
            "blocks",
            "allows",
        )
        itemset_counts = candidates.groupBy("tokens").agg(
            *(F.sum(c).alias(c) for c in ("blocks", "allows"))
        )
        frequent = itemset_counts.where(col("blocks") >= min_support_count)
        frequent = workspace.save(
            frequent if frontier is None else _prune_candidates(frequent, frontier)
        )
        new_rules = frequent.where(is_confident).select("tokens")
        rules = new_rules if rules is None else rules.union(new_rules)
        frontier = frequent.where(~is_confident)
        if frontier.isEmpty():
            return rules
        index = hint_lookup_join(
            frontier.select("tokens"), 128 + 2 * length(array_join(tokens, " "))
        )
        projected_baskets = candidates.where(size(suffix) > 0).join(
            index, "tokens", "semi"
        )


def _prune_candidates(candidates: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in `frontier` and match more allowed URLs."""
    subsets = transform(
        "tokens", lambda token: F.filter("tokens", lambda other: other != token)
    )
    subset_counts = frontier.select(
        col("tokens").alias("part"), col("allows").alias("part_allows")
    )
    joined = candidates.withColumn("part", explode(subsets)).join(subset_counts, "part")
    more_selective = joined.where(col("allows") < col("part_allows")).groupBy(
        candidates.columns
    )
    return more_selective.count().where(col("count") == size("tokens")).drop("count")


def _measured(rules: DataFrame, examples: DataFrame, n_examples: int) -> DataFrame:
    """Compute each rule's `confidence` and `support` against the full URLs in `examples`."""
    tokenized = examples.select(
        "blocked", evaluate_once(tokenize_url(col("url"))).alias("present")
    )
    by_rule = _join_matching_rules(tokenized, rules).groupBy("anchor", "tokens")
    n_blocked = count_if("blocked")
    confidence = (n_blocked / count("*")).alias("confidence")
    return by_rule.agg(confidence, (n_blocked / n_examples).alias("support"))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's `present` array."""
    index = hint_lookup_join(rules, 128 + 2 * length(array_join("tokens", " ")))
    candidates = df.withColumn("anchor", explode("present")).join(index, "anchor")
    return candidates.where(size(array_except("tokens", "present")) == 0)
