"""Finding secrets, by rules and by how random a token looks. Built-in functions only.

Two first-order Markov models of characters are trained, one on random strings and one on ordinary
words and identifiers. A token is a secret if the first makes it far likelier than the second. The
models differ by one small table of log-likelihood ratios, so scanning shuffles nothing.
"""

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

from panewright.llm import spans
from panewright.llm.frames import (
    bind,
    bounded_sample,
    document_key,
    materialize,
    spread,
)

# The rules: a value assigned to a telling name, an access key id, and a long hex string. The secret
# itself is group 1, and a match counts only if that is not too short.
_SECRET_NAME_PATTERN = r"(?i:password|passwd|secret|token|api_?key)"
_RULE_PATTERNS = {
    "assign": rf"""{_SECRET_NAME_PATTERN}["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"(AKIA[A-Z0-9]{16,}+)",
    "hex": r"([0-9a-f]{24,}+)",
}
_MIN_SECRET_LENGTH = 6
RULE_KINDS = tuple(_RULE_PATTERNS)
RANDOM_KIND = "random"

# The characters of base64 and its URL-safe form. State 0 of a model is the start of a token.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_N_STATES = len(ALPHABET) + 1

# This share of the random model is uniform, for generators that the samples do not show.
_UNIFORM_SHARE = 0.5


class RandomnessModel(NamedTuple):
    """log P(next | previous, random) - log P(next | previous, ordinary), row by previous state."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """The log-likelihood ratio of a whole token; above 0 speaks for a random string."""
        table = split(lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<double>"
        )
        terms = bind(
            table,
            lambda ratios: transform(_encode_transitions(token), lambda at: ratios[at]),
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)


def fit_randomness_model(
    samples: DataFrame, *, token_col: str = "token", label_col: str = "is_random"
) -> RandomnessModel:
    """Train both models on all distinct labelled tokens. Rare states fall back on plain frequency.

    Only the counts of transitions are collected. Null tokens and labels teach nothing. Without
    random samples that model is uniform; without ordinary ones there is no evidence against any
    token.
    """
    label = col(label_col).cast("boolean").alias("label")
    token = col(token_col).alias("token")
    tokens = samples.select(label, token).dropna().distinct()
    steps = tokens.select(
        "label", explode(_encode_transitions(col("token"))).alias("step")
    )
    counts = Counter()
    leaving = Counter()
    entering = {True: Counter(), False: Counter()}
    for is_random, step, count in steps.groupBy("label", "step").count().collect():
        counts[is_random, step] = count
        leaving[is_random, step // _N_STATES] += count
        entering[is_random][step % _N_STATES] += count

    def chance(is_random: bool, step: int) -> float:
        previous, state = divmod(step, _N_STATES)
        frequency = (entering[is_random][state] + 1) / (
            entering[is_random].total() + _N_STATES
        )
        smoothed = counts[is_random, step] + _N_STATES * frequency
        return smoothed / (leaving[is_random, previous] + _N_STATES)

    def log_ratio(step: int) -> float:
        random = (1 - _UNIFORM_SHARE) * chance(True, step) + _UNIFORM_SHARE / _N_STATES
        return (
            round(math.log(random / chance(False, step)), 3) if entering[False] else 0.0
        )

    return RandomnessModel(tuple(map(log_ratio, range(_N_STATES**2))))


def extract_labelled_tokens(
    docs: DataFrame,
    *,
    max_documents: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Training samples, `token` and `is_random`, from at most `max_documents` whole texts.

    What the rules find is labelled random, and all other tokens ordinary.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )
    keys = bounded_sample(
        materialize(texts.select("doc").distinct()), "doc", max_documents
    )
    sample = spread(texts.join(broadcast(keys), "doc", "semi"), "doc")
    values = concat(
        *(regexp_extract_all("text", lit(rule), 1) for rule in _RULE_PATTERNS.values())
    )
    secrets = F.filter(values, lambda value: length(value) >= _MIN_SECRET_LENGTH)
    rest = regexp_replace("text", "|".join(_RULE_PATTERNS.values()), " ")
    others = array_distinct(regexp_extract_all(rest, lit(_token_pattern(1)), 0))
    by_label = create_map(lit(True), secrets, lit(False), others)
    labelled = sample.select(explode(by_label).alias("is_random", "tokens"))
    return labelled.select(explode("tokens").alias("token"), "is_random")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_evidence: float = 1.5,
    text_col: str = "text",
) -> DataFrame:
    """Every row of `docs` with its `spans`, by start and then in the order of `RULE_KINDS`.

    Each rule gives its leftmost non-overlapping matches; that of an assignment includes the name.
    A token of at least `min_length` characters that overlaps none of those is a span of kind
    `random` if its log-likelihood ratio per character reaches `min_evidence`.

    Every row is scanned on its own and whole, so repeated rows stay repeated. Null and empty texts
    have no spans.
    """
    text = col(text_col)
    kinds = lit([*RULE_KINDS, RANDOM_KIND])
    by_rule = concat(*(_find_rule_spans(text, kind) for kind in RULE_KINDS))
    by_model = F.filter(
        spans.find_matches(text, RANDOM_KIND, _token_pattern(min_length)),
        lambda span: model.evidence(span["value"])
        >= min_evidence * length(span["value"]),
    )
    found = bind(
        by_rule, lambda known: concat(known, spans.exclude_overlapping(by_model, known))
    )
    in_order = spans.sort_spans(
        transform(found, spans.bare),
        lambda s: [s["start"], array_position(kinds, s["kind"])],
    )
    return docs.withColumn("spans", in_order)


def _find_rule_spans(text: Column, kind: str) -> Column:
    def counts(span: Column) -> Column:
        return (
            length(regexp_extract(span["value"], _RULE_PATTERNS[kind], 1))
            >= _MIN_SECRET_LENGTH
        )

    return F.filter(spans.find_matches(text, kind, _RULE_PATTERNS[kind]), counts)


def _token_pattern(min_length: int) -> str:
    return f"[A-Za-z0-9+/_-]{{{min_length},}}+"


def _encode_transitions(token: Column) -> Column:
    """For each character, previous state * `_STATES` + its own. Strange characters are state 0."""

    def steps(states: Column) -> Column:
        return transform(
            states,
            lambda state, n: coalesce(get(states, n - 1), lit(0)) * _N_STATES + state,
        )

    characters = array_remove(split(token, ""), "")
    return bind(
        transform(characters, lambda char: position(char, lit(ALPHABET))), steps
    )
