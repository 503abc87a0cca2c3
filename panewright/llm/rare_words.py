"""Rare-word blocking keys for lines that share a common passage.

A line shares all but k of its words with any similar line, so their t rarest shared words are
among its rarest k + t. See Wang et al., "Can We Beat the Prefix Filtering?" (SIGMOD 2012). Word
frequency is measured among the lines containing each passage, so the passage's words rank last
however rare they are elsewhere. These filters produce no false negatives under any word ordering.

Blocking on a passage word would put every line containing the passage in one bucket, so the
passage is first subtracted from each line as a multiset. If more than k words remain, any similar
line also retains one of them, and the line is indexed by those remaining words only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    array_repeat,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panewright.functions.general import evaluate_once
from panewright.llm import word_edits
from panewright.llm.frames import Workspace, hint_lookup_join

# Two lines must share one rare word, plus one more per this many words in the shorter line.
_WORDS_PER_MATCH = 24

# Word frequencies are estimated from a 1-in-N sample of the lines containing a passage.
_SAMPLE_STEP = 16

# Words in fewer than 1 in N sampled lines are ranked by word code only.
_RANKED_HOLDERS = 32

# Repeats are counted word by word in lines with at most this many distinct words.
_FEW_WORDS = 128

# Bitmap columns. Each word in a line sets one bit in one of them.
_BITS = [f"bits_{n}" for n in range(4)]

SKETCH = ["serial", "n_words", "unchanged", *_BITS]


def build_sketches(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Build each line's `SKETCH`: a word bitmap and the minimum number of `unchanged` words."""
    length, word = col("n_words"), col("word")
    bit = call_function("shiftleft", lit(1).cast("long"), word.bitwiseAND(63))
    slot = pmod(shiftright(word, 6), lit(len(_BITS)))
    bitmaps = (
        bit_or(when(slot == i, bit).otherwise(0)).alias(c) for i, c in enumerate(_BITS)
    )
    words = lines.select("serial", length, explode("codes").alias("word"))
    min_unchanged = length - word_edits.max_edit_distance(
        length, length, min_similarity
    )
    return (
        words.groupBy("serial", length)
        .agg(*bitmaps)
        .withColumn("unchanged", min_unchanged)
    )


def may_be_similar(one: Column, other: Column) -> Column:
    """Check that neither sketch has too many words missing from the other."""
    min_unchanged = greatest(one["unchanged"], other["unchanged"])

    def is_within_edit_limit(own: Column, target: Column) -> Column:
        n_missing = sum(
            bit_count(own[c].bitwiseAND(bitwise_not(target[c]))) for c in _BITS
        )
        return n_missing <= own["n_words"] - min_unchanged

    return is_within_edit_limit(one, other) & is_within_edit_limit(other, one)


def postings(members: DataFrame, lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Index each member by its rarest words, with one `bucket` per `passage` and word.

    `members` must include the `SKETCH` columns and `group`. Each posting carries that group and an
    `entry` struct for `matches`.
    """
    row_bytes = 64 + 8 * (F.size("usual") + F.size("frequent"))
    ranked_words = hint_lookup_join(
        workspace.save(_find_frequent_words(members, lines)), row_bytes
    )
    member_lines = lines.select("serial", "codes").join(
        members.hint("shuffle_hash"), "serial"
    )
    member_lines = member_lines.join(ranked_words, "passage", "left")
    passage_words, frequent_words = (
        coalesce(c, array().cast("array<long>")) for c in ("usual", "frequent")
    )
    rare_words = sort_array(array_except("own", frequent_words), asc=False)
    derived_columns = {
        "numbered": word_edits.number_code_occurrences(col("codes")),
        "own": transform(
            array_except("numbered", passage_words), lambda word: shiftright(word, 32)
        ),
        "words": concat(rare_words, array_intersect(frequent_words, "own")),
        "prefix": _prefix(
            col("own"), col("words"), array_intersect(passage_words, "numbered")
        ),
    }
    for name, expr in derived_columns.items():
        member_lines = member_lines.withColumn(name, evaluate_once(expr))
    member_lines = workspace.save(
        member_lines.select("passage", "group", *SKETCH, "prefix.*")
    )
    exploded = member_lines.select("*", posexplode("rarest").alias("rank", "word"))
    return exploded.where(col("word").isNotNull()).select(
        xxhash64("passage", "word").alias("bucket"),
        "serial",
        "group",
        struct(*SKETCH, "rank", "quota").alias("entry"),
    )


def matches(meetings: DataFrame) -> DataFrame:
    """Apply the prefix and bitmap filters to the entry pairs (`one`, `other`) in `meetings`."""
    one, other = col("one"), col("other")
    min_unchanged = greatest(one["unchanged"], other["unchanged"])
    min_matches = least(one["quota"], other["quota"])
    in_prefix = [
        entry["rank"] < entry["n_words"] - min_unchanged + min_matches
        for entry in (one, other)
    ]
    return meetings.where(
        in_prefix[0] & in_prefix[1] & may_be_similar(one, other)
    ).select(
        least(one["serial"], other["serial"]).alias("one"),
        greatest(one["serial"], other["serial"]).alias("other"),
        min_matches.alias("quota"),
    )


def select_candidate_pairs(word_matches: DataFrame) -> DataFrame:
    """Return the serial numbers (`one`, `other`) of line pairs with at least `quota` matches."""
    match_counts = word_matches.groupBy("one", "other", "quota").count()
    return match_counts.where(col("count") >= col("quota")).select("one", "other")


def _prefix(own: Column, words: Column, passage_words: Column) -> Column:
    """Return a line's prefix to index (`rarest`) and its required match count (`quota`).

    A line consists of `passage_words` and the remaining words, `own`, whose distinct values are
    `words`. Removing a word costs one edit per occurrence, so repetitive lines need a shorter
    prefix. When passage words are included, they are preceded by one null placeholder per repeat.
    """
    length = F.size(own)
    max_edits = col("n_words") - col("unchanged")
    min_retained = greatest(F.size(words) - max_edits, lit(1))
    min_matches = least(
        (col("n_words") / _WORDS_PER_MATCH).cast("int") + 1, min_retained
    )

    def remove_word(acc: Column, word: Column) -> Column:
        return when(length - F.size(acc) > max_edits, acc).otherwise(
            array_remove(acc, word)
        )

    def build_prefix(
        ordered: Column, size: Column, min_matches: Column | int
    ) -> Column:
        return struct(
            F.slice(ordered, 1, size).alias("rarest"), lit(min_matches).alias("quota")
        )

    padding = array_repeat(lit(None).cast("long"), length - F.size(words))
    prefix_length = F.size(words) - F.size(
        array_distinct(aggregate(words, own, remove_word))
    )
    is_repetitive = (F.size(words) <= _FEW_WORDS) & (2 * F.size(words) < length)
    return (
        when(
            length <= max_edits,
            build_prefix(concat(words, padding, passage_words), max_edits + 1, 1),
        )
        .when(is_repetitive, build_prefix(words, prefix_length, 1))
        .otherwise(build_prefix(words, max_edits + min_matches, min_matches))
    )


def _find_frequent_words(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the frequent words for each `passage` from a sample of the lines containing it.

    `usual` holds the occurrence-numbered words found in most lines, and `frequent` holds the codes
    of the other frequent words. Both arrays are sorted by ascending frequency.
    """
    is_sampled = pmod(xxhash64("serial"), lit(_SAMPLE_STEP)) == 0
    sample = members.where(is_sampled).select("serial", "passage")
    sample_sizes = sample.groupBy("passage").agg(count("*").alias("holders"))
    numbered_word = explode(word_edits.number_code_occurrences(col("codes"))).alias(
        "word"
    )
    words = sample.join(lines.where(is_sampled), "serial").select(
        "passage", numbered_word
    )
    counts = words.groupBy("passage", "word").count().where(col("count") > 1)
    is_frequent = col("count") * _RANKED_HOLDERS >= col("holders")
    counts = counts.join(sample_sizes, "passage").where(is_frequent)
    counts = counts.withColumn("is_usual", 2 * col("count") > col("holders"))
    is_passage_word = col("is_usual")
    word = (
        when(is_passage_word, col("word"))
        .otherwise(shiftright("word", 32))
        .alias("word")
    )
    counts = counts.groupBy("passage", is_passage_word, word).agg(
        F.max("count").alias("count")
    )

    def collect_by_frequency(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("count", "word"))))[
            "word"
        ]

    word_lists = collect_by_frequency(is_passage_word).alias(
        "usual"
    ), collect_by_frequency(~is_passage_word).alias("frequent")
    return counts.groupBy("passage").agg(*word_lists)
