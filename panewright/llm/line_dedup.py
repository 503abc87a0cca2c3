"""Removing lines that repeat, exactly or nearly, anywhere in a corpus. Built-in functions only.

Similar lines share some of their rarest runs of three words, so sorting those grams into buckets
finds the pairs. A gram that many lines have would pair them all. A line with such a passage is
first compared with the passage's hubs, which unites a crowd of near copies in linear time. Lines
that still lie in different groups are put in buckets of the passage and one of their rarest words.
While those are crowded, each line tries a few others, which unites the crowds that the hubs missed.
Then all that are left apart meet, so the groups are those that comparing all pairs would give.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panewright.functions.general import evaluate_once
from panewright.llm import frames, rare_words, word_edits
from panewright.llm.frames import (
    Workspace,
    bind,
    document_key,
    hint_lookup_join,
    materialize,
    hint_join_by_size,
    spread,
    with_lookup_columns,
)
from panewright.llm.groups import merge_groups

# A bucket is searched in tiles of about this many lines.
TILE = 256

# Buckets are searched in up to this many parts, one after another, so that less is on disk at once.
_PARTS = 3

# Fewer rows than this are not worth a part of their own.
_ROWS_PER_PART = 10_000_000

# A task sorts the grams of about this many words.
_WORDS_PER_TASK = 2_000_000

# The working tables hold hashes and serial numbers, for which a dictionary is not worth its time.
_PLAIN_NUMBERS = {"parquet.enable.dictionary": "false"}

# A gram that occurs this often is a common passage.
_COMMON = 32

# So is one that occurs this often in one of so many lines. It is never brought to a single task.
_SAMPLE_HITS, _SAMPLE_STEP = 4, 64

# What the flags of 64 consecutive lines take in a hash table.
_BYTES_PER_BLOCK = 32

# Hubs are chosen among lines whose lengths differ by at most the square of this factor.
_LENGTH_STEP = 1.1

# In a round of trials, a line is compared with at most this many others.
_TRIALS = 8

# Buckets are searched whole once that takes at most this many meetings for each line in them.
_MEETINGS_PER_POSTING = 32


class _Buckets(NamedTuple):
    """The `postings` of buckets with several groups, with their `size` and `largest` group."""

    postings: DataFrame
    n_postings: int
    n_meetings: float


def dedup_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of `docs` without its repeated lines, with `n_lines` and `n_lines_removed`.

    Lines end at line feeds and are compared by their lower-case words. Two are linked if
    1 - (words inserted, deleted or replaced) / (words of the longer) is at least `min_similarity`.
    Of each connected group the occurrence with the least id stays, and within that document the
    first.

    Lines without words always stay. A null text stays null and has no lines; a text that loses all
    its lines becomes empty. Texts and lines of any length are compared whole. Rows equal in id and
    text are one document and get the same result. Null ids come after all others, and different
    texts under one id are put in the order of their hashes.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0, up to 1")
    key = document_key(id_col, text_col)
    text = col(text_col)
    texts = docs.select(key.alias("doc"), text.alias("text"))
    with Workspace(docs.sparkSession, _PLAIN_NUMBERS) as work:
        occurrences = work.save(_extract_line_occurrences(texts, min_similarity))
        copies = F.min("serial").alias("serial"), F.count("*").alias("copies")
        distinct = work.save(occurrences.groupBy("line").agg(*copies))
        lines = _filter_by_serials(
            occurrences.drop("doc", "line_no", "line"), distinct, work
        )
        groups = _cluster_similar_lines(
            lines, distinct.where(col("copies") > 1), min_similarity, work
        )
        removals = materialize(
            _find_duplicate_lines(occurrences, distinct, groups, work)
        )

    def cleaned(found: Column) -> dict[str, Column]:
        removed = found["line_nos"]
        return {
            "n_lines": coalesce(array_size(split(text, "\n")), lit(0)).cast("long"),
            "n_lines_removed": coalesce(array_size(removed), lit(0)).cast("long"),
            text_col: when(removed.isNull(), text).otherwise(
                _remove_lines(text, removed)
            ),
        }

    return with_lookup_columns(
        docs, key, removals, cleaned, 96 + 4 * F.size("line_nos")
    )


def _extract_line_occurrences(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Each line with words: `doc`, `line_no`, a `serial`, hash `line`, and what its keys need."""
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("line_no", "raw"))
    codes = word_edits.word_codes(word_edits.extract_normalized_words(col("raw")))
    lines = lines.withColumn("codes", evaluate_once(codes))
    lines = lines.where(F.size("codes") > 0).select(
        "doc",
        "line_no",
        # Unlike hashes, rising numbers take next to no room in a compressed shuffle.
        monotonically_increasing_id().alias("serial"),
        xxhash64("codes").alias("line"),
        F.size("codes").alias("n_words"),
        "codes",
    )
    return lines.withColumn(
        "least_rarity", word_edits.least_rarity(col("codes"), min_similarity)
    )


def _cluster_similar_lines(
    lines: DataFrame, copied: DataFrame, min_similarity: float, work: Workspace
) -> DataFrame:
    """The `group` of each `serial` that is similar to another."""

    def similar(pairs: DataFrame, among: DataFrame) -> DataFrame:
        return work.save(_similar(work.save(pairs), among, min_similarity, work))

    direct, passages = _find_gram_matches(lines, min_similarity, work)
    holders = work.save(_filter_by_serials(lines, passages, work))
    members = rare_words.build_sketches(holders, min_similarity).join(
        passages, "serial"
    )
    members = work.save(
        members.join(copied.drop("line"), "serial", "left").fillna(1, "copies")
    )
    links = similar(direct.union(_pairs_with_hubs(members, work)).distinct(), lines)
    groups = merge_groups(
        _get_pair_serials(links).withColumn("group", col("serial")), links, work
    )

    members = _find_unresolved_members(work.save(_with_group(members, groups)), work)
    buckets = _find_multi_group_buckets(
        rare_words.postings(members, holders, work), work
    )
    before = math.inf
    # Trials go on as long as they halve a costly search of the whole buckets.
    while _MEETINGS_PER_POSTING * buckets.n_postings < buckets.n_meetings <= before / 2:
        groups = _merge_linked_groups(
            groups, similar(_sample_candidate_pairs(buckets), holders), work
        )
        regrouped = _with_group(
            buckets.postings.select("bucket", "serial", "entry"), groups
        )
        buckets, before = _find_multi_group_buckets(regrouped, work), buckets.n_meetings
    across = rare_words.select_candidate_pairs(_find_cross_group_pairs(buckets, work))
    return _merge_linked_groups(groups, similar(across, holders), work)


def _merge_linked_groups(
    groups: DataFrame, links: DataFrame, work: Workspace
) -> DataFrame:
    """`groups` with further `links` between lines."""
    bridges = _with_group(
        _with_group(links, groups, "one", "from"), groups, "other", "to"
    )
    groups = groups.join(_get_pair_serials(links), "serial", "full")
    groups = groups.withColumn("group", coalesce("group", "serial"))
    return merge_groups(groups, bridges.select("from", "to").toDF("one", "other"), work)


def _get_pair_serials(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("one", "other")).alias("serial")).distinct()


def _with_group(
    rows: DataFrame, groups: DataFrame, serial: str = "serial", group: str = "group"
) -> DataFrame:
    """`rows` with the `group` of their `serial`. A line that `groups` lacks is its own."""
    joined = rows.join(groups.toDF(serial, group), serial, "left")
    return joined.withColumn(group, coalesce(group, serial))


def _find_gram_matches(
    lines: DataFrame, min_similarity: float, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """The lines, `one` and `other`, that share enough rare grams at fitting places.

    Common grams give no pairs. A second table has each `passage` of a `serial` with enough of them,
    and its `n_grams` there. A passage is named after one line that holds it, so most grams of a
    long one get the same name. Two lines need to meet only under the greatest name that they share,
    up to which both have enough grams. So a line leaves out its passages before that point, and
    those with the most holders tend to be among them.
    """
    length, serial, at, other = (
        col(name) for name in ("n_words", "serial", "at", "other")
    )
    total = lines.agg(F.sum(length)).first()[0] or 0
    tasks = total // (_PARTS * _WORDS_PER_TASK)
    grams = word_edits.extract_key_grams(lines, min_similarity)
    name = F.min(shiftrightunsigned(xxhash64(serial), 1))
    sample = lines.where(pmod(xxhash64(serial), lit(_SAMPLE_STEP)) == 0)
    hot = word_edits.extract_key_grams(sample, min_similarity).groupBy("bucket")
    hot = hot.agg(F.count("*").alias("count"), name.alias("passage"))
    hot = hint_lookup_join(
        work.save(hot.where(col("count") >= _SAMPLE_HITS).drop("count")), 32
    )

    # Hot grams go to a negative bucket per line and passage, from which the passage is read back.
    apart = coalesce(bitwise_not(col("passage").bitwiseXOR(serial)), "bucket")
    is_hot = col("bucket") < 0
    hot_name = bitwise_not("bucket").bitwiseXOR(serial)
    bucket = Window.partitionBy("bucket")
    is_common = is_hot | (col("count") >= _COMMON)
    passage = when(is_hot, hot_name).otherwise(name.over(bucket))
    aligned = word_edits.may_align(
        length, at, other["n_words"], other["at"], min_similarity
    )

    def matches(is_own: Column) -> DataFrame:
        own = (
            grams.where(is_own).join(hot, "bucket", "left").withColumn("bucket", apart)
        )
        own = spread(own.drop("passage"), "bucket", at_least=tasks)
        own = own.withColumn("count", F.count("*").over(bucket))
        shared = own.where(is_hot | (col("count") > 1))
        others = collect_list(when(~is_common, struct(serial, length, at))).over(bucket)
        met = shared.withColumns({"others": others, "passage": passage})
        met = met.withColumn("other", explode_outer("others"))
        found = met.where(is_common | ((serial < other["serial"]) & aligned)).select(
            serial,
            least(length, other["n_words"]).alias("n_words"),
            when(is_common, col("passage")).alias("passage"),
            other["serial"].alias("other"),
        )
        return found.groupBy(found.columns).count()

    found = _process_in_chunks(matches, total, work)
    rare, common = word_edits.quotas(length, min_similarity)
    pairs = found.where(other.isNotNull()).groupBy(serial.alias("one"), other, length)
    pairs = pairs.agg(F.sum("count").alias("count")).where(col("count") >= rare)
    held = found.where(other.isNull()).repartition(serial)
    held = held.groupBy(serial, length, "passage").agg(F.sum("count").alias("n_grams"))
    so_far = F.sum("n_grams").over(Window.partitionBy(serial).orderBy("passage"))
    passages = held.withColumn("so_far", so_far).where(col("so_far") >= common)
    return pairs.select("one", "other"), work.save(
        passages.select(serial, "passage", "n_grams")
    )


def _process_in_chunks(
    step: Callable[[Column], DataFrame], n_rows: int, work: Workspace
) -> DataFrame:
    """What `step` makes of each part of the buckets, saved before the next part begins."""
    count = min(n_rows // _ROWS_PER_PART + 1, _PARTS)
    parts = (pmod("bucket", lit(count)) == n for n in range(count))
    return reduce(
        lambda some, more: some.union(more), (work.save(step(part)) for part in parts)
    )


def _filter_by_serials(
    lines: DataFrame, wanted: DataFrame, work: Workspace
) -> DataFrame:
    """The `lines` with a `wanted` serial number. Reading them again never repeats a shuffle.

    A wanted line is one bit, so that even tens of millions are looked up where the lines lie.
    """
    block = shiftright("serial", 6).alias("block")
    flag = call_function(
        "shiftleft", lit(1).cast("long"), (col("serial") % 64).cast("int")
    )
    blocks = work.save(wanted.groupBy(block).agg(bit_or(flag).alias("flags")))
    size = blocks.count() * _BYTES_PER_BLOCK
    flagged = lines.select("*", block).join(hint_join_by_size(blocks, size), "block")
    chosen = flagged.where(col("flags").bitwiseAND(flag) != 0).select(lines.columns)
    return chosen if size <= frames.MAX_BROADCAST_BYTES else work.save(chosen)


def _pairs_with_hubs(members: DataFrame, work: Workspace) -> DataFrame:
    """Each line with the hubs of about its length, per passage, if they look alike.

    One hub is the most copied line. In a crowd the barest is another: lines that add a few words to
    the passage are similar to it, even where a slightly longer hub is too far from them all.
    """
    step = floor(log(_LENGTH_STEP, "n_words"))
    members = members.withColumn("band", explode(array(step, step + 1)))
    members = members.withColumn("added", col("n_words") - col("n_grams"))
    copied = when(
        F.count("*") > 1, max_by("serial", _add_tiebreaker("copies", "serial"))
    )
    barest = when(
        F.count("*") >= _COMMON, min_by("serial", _add_tiebreaker("added", "serial"))
    )
    hubs = members.groupBy("passage", "band").agg(array(copied, barest).alias("hubs"))
    hubs = hubs.select(
        "passage", "band", explode(array_distinct("hubs")).alias("serial")
    )
    one = struct(*rare_words.SKETCH)
    other = col("other")
    hubs = hubs.join(members, ["passage", "band", "serial"])
    hubs = work.save(hubs.select("passage", "band", one.alias("other")))
    pairs = members.join(hint_lookup_join(hubs, 128), ["passage", "band"])
    pairs = pairs.where(
        (one["serial"] != other["serial"]) & rare_words.may_be_similar(one, other)
    )
    return pairs.select("serial", other["serial"]).toDF("one", "other")


def _find_unresolved_members(members: DataFrame, work: Workspace) -> DataFrame:
    """The `members` whose length fits those of their passage that are not in its largest group."""
    sizes = members.groupBy("passage", "group").count().groupBy("passage")
    largest = work.save(
        sizes.agg(max_by("group", _add_tiebreaker("count", "group")).alias("group"))
    )
    strays = members.join(
        hint_lookup_join(largest), ["passage", "group"], "anti"
    ).groupBy("passage")
    spans = work.save(
        strays.agg(F.min("unchanged").alias("low"), F.max("n_words").alias("high"))
    )
    fits = (col("n_words") >= col("low")) & (col("unchanged") <= col("high"))
    return members.join(hint_lookup_join(spans), "passage").where(fits)


def _add_tiebreaker(count: str, name: str) -> Column:
    """`count` plus a fraction that is drawn by `name`, so that ties always end alike."""
    return col(count) + xxhash64(name) / 2.0**65


def _find_multi_group_buckets(postings: DataFrame, work: Workspace) -> _Buckets:
    """The buckets in which groups can meet, and about how many meetings of lines that takes."""
    mixed = postings.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    mixed = work.save(mixed.where("is_mixed").select("bucket"))
    n_buckets = mixed.count()
    postings = work.save(
        postings.join(hint_join_by_size(mixed, 32 * n_buckets), "bucket", "semi")
    )
    size = F.sum("count")
    buckets = postings.groupBy("bucket", "group").count().groupBy("bucket")
    buckets = buckets.agg(
        size.alias("size"),
        max_by("group", "count").alias("largest"),
        ((size - F.max("count")) * size.cast("double")).alias("meetings"),
    )
    buckets = work.save(buckets)
    totals = (
        total or 0 for total in buckets.agg(F.sum("size"), F.sum("meetings")).first()
    )
    return _Buckets(
        postings.join(hint_join_by_size(buckets, 64 * n_buckets), "bucket"), *totals
    )


def _sample_candidate_pairs(buckets: _Buckets) -> DataFrame:
    """Each line outside a bucket's largest group, with a few of other groups that look alike.

    They are drawn anew in each round, so a line that is similar to much of a crowd soon joins it.
    """
    seed = lit(buckets.n_meetings)
    one = col("one.entry")
    other = col("other.entry")
    cell = pmod(xxhash64(seed, "bucket", "serial"), ceil(col("size") / _TRIALS))
    drawn = buckets.postings.withColumn("cell", cell)
    line = struct("group", "entry")
    hosts = drawn.select("bucket", "cell", line.alias("other"))
    visitors = drawn.where(col("group") != col("largest"))
    visitors = visitors.select("bucket", "cell", line.alias("one"))
    met = visitors.join(hosts.hint("merge"), ["bucket", "cell"])
    is_apart = col("one.group") != col("other.group")
    alike = met.where(is_apart & rare_words.may_be_similar(one, other))
    pairs = alike.select(one["serial"], other["serial"]).toDF("one", "other")
    draw = xxhash64(seed, "one", "other")
    trials = pairs.groupBy("one", pmod(draw, lit(_TRIALS)))
    return trials.agg(min_by("other", draw).alias("other")).select("one", "other")


def _find_cross_group_pairs(buckets: _Buckets, work: Workspace) -> DataFrame:
    """All pairs of lines that share a bucket and are not yet in one group.

    The largest group of a bucket is dealt out over tiles, and only the others visit every tile.
    """
    line = struct("group", "entry")
    host = col("other.group")
    tiles = ceil(col("size") / TILE)
    met_once = (host == col("largest")) | (host < col("one.group"))

    def matches(is_own: Column) -> DataFrame:
        own = buckets.postings.where(is_own)
        tile = pmod(xxhash64("serial"), tiles)
        hosts = own.select("bucket", tile.alias("tile"), line.alias("other"))
        visitors = own.where(col("group") != col("largest")).select(
            "bucket",
            "largest",
            explode(sequence(lit(0), tiles - 1)).alias("tile"),
            line.alias("one"),
        )
        met = visitors.join(hosts.hint("merge"), ["bucket", "tile"]).where(met_once)
        return rare_words.matches(
            met.select("one.entry", "other.entry").toDF("one", "other")
        )

    return _process_in_chunks(matches, buckets.n_postings, work)


def _similar(
    pairs: DataFrame, lines: DataFrame, min_similarity: float, work: Workspace
) -> DataFrame:
    """The `pairs` of serial numbers that are few edits apart."""
    lines = _filter_by_serials(lines, _get_pair_serials(pairs), work).select(
        "serial", "n_words", "codes"
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            lines.toDF(side, f"{side}_words", f"{side}_codes").hint("merge"), side
        )
    limit = word_edits.max_edit_distance(
        col("one_words"), col("other_words"), min_similarity
    )
    similar = word_edits.codes_within_edit_distance(
        col("one_codes"), col("other_codes"), limit
    )
    return pairs.where(similar).select("one", "other")


def _find_duplicate_lines(
    occurrences: DataFrame, distinct: DataFrame, groups: DataFrame, work: Workspace
) -> DataFrame:
    """Per `doc`, the `line_nos` of the lines whose group has an earlier occurrence."""
    is_repeated = (col("copies") > 1) | col("group").isNotNull()
    repeated = distinct.join(groups, "serial", "left").where(is_repeated)
    repeated = repeated.select("line", coalesce("group", "serial").alias("group"))
    place = struct(col("doc.id").isNull().alias("unnamed"), "doc", "line_no")
    members = occurrences.join(hint_lookup_join(work.save(repeated)), "line")
    members = work.save(members.select("group", place.alias("place")))
    firsts = members.groupBy("group").agg(F.min("place").alias("place"))
    firsts = firsts.select("place.doc", col("place.line_no").alias("first"))
    places = members.select("place.doc", "place.line_no")
    places = places.unionByName(firsts, allowMissingColumns=True)
    later = array_except(collect_set("line_no"), collect_set("first")).alias("line_nos")
    return places.groupBy("doc").agg(later).where(F.size("line_nos") > 0)


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_rest(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), F.size(lines) - 1), line_nos)
        return array_join(transform(kept, lambda line_no: lines[line_no]), "\n")

    return bind(split(text, "\n"), join_rest)
