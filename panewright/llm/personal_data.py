"""Finding personal data, by rules and by the contexts that the rules' finds appear in.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers. These are the seeds of a
bootstrap, as in Agichtein and Gravano, "Snowball" (DL 2000). The words around a mention give
lexical patterns, such as `call me at _`. Patterns and the distinct strings that fill them form a
graph over the whole corpus, which is scored in turns: a pattern is trusted if most of its strings
are of one kind, and a string that fills trusted patterns is taken to be of that kind too, and lends
its weight to its other patterns. Built-in functions only.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    forall,
    inline,
    length,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panewright.llm import spans
from panewright.llm.frames import (
    Workspace,
    bind,
    document_key,
    hint_lookup_join,
    materialize,
    with_lookup_columns,
)

# The rules. Possessive loops and looking behind change no match; they keep the time linear and the
# stack flat on long runs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# What may fill a pattern: groups of hex digits between colons, a token that mixes letters with
# digits or signs, or a number of six digits or more with the usual separators.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9@_.%+()\[\]-])(?:"
    r"(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}"
    r"|(?=[A-Za-z.%+-]*+[0-9@_(\[])(?=[0-9@_.%+-]*+[A-Za-z])"
    r"[A-Za-z0-9@][A-Za-z0-9@_.%+()\[\]-]{4,}[A-Za-z0-9]"
    r"|\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+)"
)

RULE_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# How many words before and after a mention each of its patterns takes.
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))

# Every pattern counts as having this many further strings of no kind, so chance trusts few.
_CONFIDENCE_SMOOTHING = 2


def find_personal_data(
    docs: DataFrame,
    *,
    min_confidence: float = 0.6,
    iterations: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of `docs` with its `spans`, in the order of `RULE_KINDS` and then by start.

    Rules give their leftmost non-overlapping matches that pass a test: parts of at most 255, 13 to
    19 digits with a Luhn check digit, 9 to 15 digits. After them come all mentions of the strings
    that the bootstrap discovered, as kind `identifier`, unless they overlap a rule's span. A span
    also says which kind it `resembles`, and with what `confidence`.

    Texts of any length are searched whole; null and empty ones have no spans. Ids play no part in
    the result and may be null or repeated. Copies of a text lend a pattern no further weight. A
    string that resembles two kinds equally gets the later in the alphabet.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("doc"), col(text_col).alias("text"))
    with Workspace(docs.sparkSession) as work:
        mentions = work.save(_extract_mentions(texts))
        discovered = bootstrap_identifiers(mentions, min_confidence, iterations, work)
        by_rule = mentions.where(col("kind") != DISCOVERED_KIND).withColumns(
            {"resembles": col("kind"), "confidence": lit(1.0)}
        )
        candidates = mentions.where(col("kind") == DISCOVERED_KIND)
        found = by_rule.unionByName(
            candidates.join(hint_lookup_join(discovered), "instance")
        )
        span = struct("kind", "start", "end", "resembles", "confidence")
        kinds = lit([*RULE_KINDS, DISCOVERED_KIND])
        in_order = spans.sort_spans(
            collect_set(span), lambda s: [array_position(kinds, s["kind"]), s["start"]]
        )
        by_doc = materialize(found.groupBy("doc").agg(in_order.alias("spans")))

    def or_none(row: Column) -> dict[str, Column]:
        return {"spans": coalesce(row["spans"], array())}

    return with_lookup_columns(docs, key, by_doc, or_none, 96 + 80 * size("spans"))


def bootstrap_identifiers(
    mentions: DataFrame, min_confidence: float, iterations: int, work: Workspace
) -> DataFrame:
    """Each `instance` that fills a trusted pattern, what it `resembles`, and the `confidence`."""
    edges = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = work.save(edges.distinct())
    seeds = (
        mentions.where(col("kind") != DISCOVERED_KIND)
        .select("instance", "kind")
        .distinct()
    )
    seeds = work.save(seeds.withColumn("belief", lit(1.0)))

    # With fewer strings than this, a pattern falls short even if all are seeds.
    enough = (
        col("count") >= min_confidence * (col("count") + _CONFIDENCE_SMOOTHING) - 1e-9
    )
    degrees = work.save(edges.groupBy("pattern").count().where(enough))
    edges = work.save(edges.join(hint_lookup_join(degrees), "pattern"))

    beliefs, inferred = seeds, seeds.limit(0)
    for _ in range(iterations):
        # Rounding makes the threshold independent of the order in which the sums are taken.
        confidence = F.round(
            F.sum("belief") / (col("count") + _CONFIDENCE_SMOOTHING), 9
        ).alias("confidence")
        patterns = edges.join(hint_lookup_join(beliefs), "instance").groupBy(
            "pattern", "count", "kind"
        )
        patterns = patterns.agg(confidence).where(col("confidence") >= min_confidence)
        trusted = hint_lookup_join(work.save(patterns.drop("count")))
        belief = F.round(1 - product(1 - col("confidence")), 9).alias("belief")
        inferred = work.save(
            edges.join(trusted, "pattern").groupBy("instance", "kind").agg(belief)
        )
        known = seeds.union(inferred).groupBy("instance", "kind")
        beliefs = work.save(known.agg(F.max("belief").alias("belief")))
        if beliefs.count() == seeds.count():
            break
    best = inferred.groupBy("instance").agg(
        F.max(struct("belief", "kind")).alias("best")
    )
    resembles = col("best.kind").alias("resembles")
    confidence = col("best.belief")
    return work.save(best.select("instance", resembles, confidence.alias("confidence")))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """The rules' spans and the other possible identifiers, with hashes of value and patterns."""
    text = col("text")

    def passing(kind: str, pattern: str, test: Callable[[Column], Column]) -> Column:
        return F.filter(
            spans.find_matches(text, kind, pattern), lambda span: test(span["value"])
        )

    by_rule = concat(
        spans.find_matches(when(text.contains("@"), text), "email", _EMAIL_PATTERN),
        passing("ip", _IP_PATTERN, _is_ip_address),
        passing("card", _CARD_PATTERN, _is_card_number),
        passing(
            "phone",
            _PHONE_PATTERN,
            lambda value: length(_extract_digits(value)).between(9, 15),
        ),
    )
    candidates = spans.find_matches(text, DISCOVERED_KIND, _IDENTIFIER_PATTERN)
    found = bind(
        by_rule,
        lambda seeds: concat(seeds, spans.exclude_overlapping(candidates, seeds)),
    )
    mentions = texts.where(text.rlike(r"[0-9@_(\[:]")).select("doc", inline(found))
    mentions = mentions.withColumns(
        {side: _words(col(side)) for side in ("before", "after")}
    )
    patterns = array_compact(
        array(*(_hash_context(*template) for template in _CONTEXT_WINDOWS))
    )
    instance = xxhash64("value").alias("instance")
    return mentions.select(
        "doc", "kind", "start", "end", instance, patterns.alias("patterns")
    )


def _words(context: Column) -> Column:
    return regexp_extract_all(lower(context), lit(r"[\p{L}\p{N}]+"), 0)


def _hash_context(n_before: int, n_after: int) -> Column:
    """The hash of so many words around a mention; null where the text has fewer."""
    before = F.slice(reverse("before"), 1, n_before)
    after = F.slice("after", 1, n_after)
    complete = (size("before") >= n_before) & (size("after") >= n_after)
    return when(complete, xxhash64(before, lit("_"), after))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    from_right = split(reverse(_extract_digits(value)), "").cast("array<int>")
    terms = transform(
        from_right, lambda d, n: when(n % 2 == 1, doubled[d]).otherwise(d)
    )
    luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), luhn)
