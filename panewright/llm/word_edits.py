"""Edit similarity of lines by words, and keys that similar lines share, in built-in functions.

A word with its two neighbours is a *gram*. An edit spoils at most three, so similar lines have a
known number in common, and a line can leave out almost that many of its most ordinary grams without
losing a partner. See Xiao et al., "Ed-Join: An Efficient Algorithm for Similarity Joins with Edit
Distance Constraints" (VLDB 2008). Any order of the grams finds every pair. Here long words count as
rare, which needs no table of frequencies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    flatten,
    floor,
    get,
    greatest,
    levenshtein,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from panewright.llm.frames import bind

# A word's code is its length above so many bits of its hash. Three codes add up within an integer.
_HASH_BITS, _LENGTH_MASK = 24, 31

# A bucket is shorter in a shuffle than a whole hash. Collisions only add candidates.
_BUCKET_BITS = 48

_SYMBOL_BYTES = 4
_CHUNK_BYTES = 1024 * _SYMBOL_BYTES


def extract_normalized_words(line: Column) -> Column:
    """The words of a line in lower case, without its punctuation and white space."""
    # Naming the plain letters and the space spares most characters a look into the Unicode tables.
    return regexp_extract_all(lower(line), lit(r"(?U)([a-z\w]+) ?"), 1)


def word_codes(words: Column) -> Column:
    """A number per word, greater for longer words."""

    def code(word: Column) -> Column:
        length = shiftleft(octet_length(word).bitwiseAND(_LENGTH_MASK), _HASH_BITS)
        return length.bitwiseOR(shiftrightunsigned(F.hash(word), 32 - _HASH_BITS))

    return transform(words, code)


def quotas(length: Column, min_similarity: float) -> tuple[Column, Column]:
    """Similar lines share so many rare `key_grams`, or else so many common ones.

    `length` is that of the shorter. This holds wherever the border between rare and common lies.
    The second quota grows with the length, so that a few stock phrases do not fill it.
    """
    shared = _min_shared_grams(length, min_similarity)
    rare = when(shared >= 6, 2).otherwise(1)
    return rare, when(shared >= 4, (shared / 6).cast("int") + 2).otherwise(1)


def least_rarity(codes: Column, min_similarity: float) -> Column:
    """The sum of codes from which a gram has to be a key for the line to meet its `quotas`."""
    rare, common = quotas(F.size(codes), min_similarity)
    spare = _min_shared_grams(F.size(codes), min_similarity) - (rare + common - 1)

    def rarities(padded: Column) -> Column:
        def rarity(code: Column, at: Column) -> Column:
            around = [padded[at], padded[at + 2]][: _gram_width(min_similarity) - 1]
            # An array that cannot hold nulls is sorted as plain integers.
            return coalesce(sum(around, code), lit(0))

        return transform(codes, rarity)

    edge = array(lit(0))
    return sort_array(bind(concat(edge, codes, edge), rarities))[spare]


def extract_key_grams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Each gram of `codes` from the `least_rarity` up, with its hash `bucket` and place `at`."""
    at = col("at")
    around = (coalesce(get("codes", place), lit(0)) for place in (at - 1, at + 1))
    code, *around = [col("code"), *around][: _gram_width(min_similarity)]
    grams = lines.select("*", posexplode("codes").alias("at", "code"))
    keys = grams.where(sum(around, code) >= col("least_rarity"))
    bucket = shiftrightunsigned(xxhash64(code, *around), 64 - _BUCKET_BITS)
    return keys.select(bucket.alias("bucket"), "serial", "n_words", at)


def may_align(
    length: Column,
    at: Column,
    other_length: Column,
    other_at: Column,
    min_similarity: float,
) -> Column:
    """Whether the allowed edits can move a word `at` a place of one line to that of the other."""
    shift = other_at - at
    needed = F.abs(shift) + F.abs(other_length - length - shift)
    return needed <= max_edit_distance(length, other_length, min_similarity)


def word_symbols(words: Column) -> Column:
    """One of a million code points per word, so that `levenshtein` counts edits of words."""

    def digits(word: Column) -> Column:
        return F.hex(pmod(xxhash64(word), lit(0xF0000)) + 0x10000)

    # Every code point has five digits, and the separator fills it up to the eight of UTF-32.
    padded = concat_ws("000", lit(""), transform(words, digits))
    return decode(unhex(padded), "UTF-32").cast("binary")


def max_edit_distance(
    one_length: Column, other_length: Column, min_similarity: float
) -> Column:
    """The most edits for which 1 - edits / (length of the longer line) is `min_similarity`."""
    return floor(greatest(one_length, other_length) * (1 - min_similarity) + 1e-9).cast(
        "int"
    )


def within_edit_distance(one: Column, other: Column, limit: Column) -> Column:
    """Whether at most `limit` edits turn one string of `word_symbols` into the other.

    Long lines are first compared stretch by stretch. That can only overstate their distance, and
    spares near copies the quadratic comparison of the whole.
    """
    size = greatest(octet_length(one), octet_length(other))

    def add_stretch(edits: Column, start: Column) -> Column:
        stretches = (
            substring(s, start, _CHUNK_BYTES).cast("string") for s in (one, other)
        )
        return edits + levenshtein(*stretches)

    starts = sequence(lit(1), size, lit(_CHUNK_BYTES))
    at_most = aggregate(starts, lit(0), add_stretch)
    exact = call_function(
        "levenshtein", one.cast("string"), other.cast("string"), limit
    )
    return when((size > 2 * _CHUNK_BYTES) & (at_most <= limit), True).otherwise(
        exact >= 0
    )


def codes_within_edit_distance(one: Column, other: Column, limit: Column) -> Column:
    """`within_edits` for `word_codes`. Most pairs are settled by bounds that take linear time.

    From above, the words are compared in place, and then with one gap where it saves most. From
    below, each word that only the longer line has takes an edit, and so does each surplus repeat.
    Those are worth counting only in a line that is mostly repeats.
    """
    is_shorter = F.size(one) <= F.size(other)
    gap = F.abs(F.size(one) - F.size(other))
    short = when(is_shorter, one).otherwise(other)
    long = when(is_shorter, other).otherwise(one)

    def agreeing(start: Column | int) -> Column:
        facing = F.slice(long, start, F.size(short))
        return zip_with(short, facing, lambda a, b: (a == b).cast("int"))

    in_place = F.size(
        array_remove(zip_with(one, other, lambda a, b: a.eqNullSafe(b)), True)
    )
    gains = zip_with(agreeing(gap + 1), agreeing(1), lambda moved, still: moved - still)
    saving = aggregate(gains, lit(0), lambda best, gain: greatest(best + gain, lit(0)))
    is_repetitive = 2 * F.size(array_distinct(long)) < F.size(long)
    surplus = F.size(
        array_except(number_code_occurrences(long), number_code_occurrences(short))
    )
    symbols = array(word_symbols(one), word_symbols(other))
    return (
        when(in_place <= limit, True)
        .when(F.size(array_except(long, short)) > limit, False)
        .when(is_repetitive & (surplus > limit), False)
        .when((gap > 0) & (in_place - saving <= limit), True)
        .otherwise(
            bind(symbols, lambda both: within_edit_distance(both[0], both[1], limit))
        )
    )


def number_code_occurrences(codes: Column) -> Column:
    """A different number for each occurrence of every code. The code is its upper 32 bits."""

    def numbered(ordered: Column) -> Column:
        def is_border(at: Column) -> Column:
            return ~get(ordered, at).eqNullSafe(get(ordered, at - 1))

        def run(start: Column, end: Column) -> Column:
            first = shiftleft(ordered[start].cast("long"), 32)
            return sequence(first, first + end - start - 1)

        def runs(borders: Column) -> Column:
            return zip_with(
                *(F.slice(borders, n, F.size(borders) - 1) for n in (1, 2)), run
            )

        return flatten(
            bind(F.filter(sequence(lit(0), F.size(ordered)), is_border), runs)
        )

    return bind(sort_array(codes), numbered)


def _gram_width(min_similarity: float) -> int:
    """Three words, or fewer where so many edits are allowed that hardly a gram would be left."""
    return next((width for width in (3, 2) if width * (1 - min_similarity) < 0.9), 1)


def _min_shared_grams(length: Column, min_similarity: float) -> Column:
    """How many grams a line has in common with any similar one, at least."""
    share = 1 - _gram_width(min_similarity) * (1 - min_similarity)
    return greatest(ceil(length * share - 1e-6).cast("int"), lit(1))
