"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Each (coordinate, value) pair in a document's signature is indexed as a *term*. Two documents are
candidates if they collide on at least T of their K terms. As in DivideSkip (Li et al., "Efficient
Merging and Filtering Algorithms for Approximate String Searches", ICDE 2008), a document's posting
lists are divided by length. A candidate must appear in one of the K - T + 1 shortest, the *prefix*,
so only those are merged, using binary search to skip sets of incompatible size. The remaining lists
are never scanned: their collisions are counted from the signatures. Candidates are then verified
against the full shingle sets.

To avoid pairwise comparison of duplicates, identical sets are deduplicated before indexing. Each
document then checks only its best candidate, which merges large near-duplicate clusters in linear
time. A final exhaustive pass checks all candidates that are still in different groups.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panewright.llm.frames import (
    Workspace,
    document_key,
    hint_lookup_join,
    materialize,
    spread,
    unique_column_name,
)
from panewright.llm.groups import merge_groups
from panewright.llm.minhash import LINK_SCHEMA, SIGNATURE_SCHEMA, PROBE_SCHEMA, MinHash
from panewright.operators import combiners
from panewright.operators.skew import with_group_totals

# Approximate number of entries per tile, the unit in which a posting list is merged.
TILE = 256

# Approximate total shingles per cell, the partition within which texts are compared.
CELL_SHINGLES = 2**17


def find_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id, with `n_shingles`, `component_id` and a `kept` flag.

    Texts are split on ASCII whitespace and A-Z is lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least `method.similarity`. Each connected component is
    identified by its smallest id, which is the document kept.

    Texts are never truncated. Null texts and texts without words have no shingles and no links.
    Rows with a null id are ignored. Rows with the same id are treated as one document; if their
    texts differ, the text with the smallest hash is used.
    """
    components = _find_components(docs, method, id_col, text_col)
    is_kept = (col("doc.id") == col("component_id")).alias("kept")
    return components.select(
        col("doc.id").alias(id_col), "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row of `docs` for each document that `find_near_duplicates` marks as kept."""
    components = _find_components(docs, method, id_col, text_col)
    canonical = components.where(col("doc.id") == col("component_id"))
    temp_col = unique_column_name(docs, "doc")

    def select_source_rows(selected: DataFrame) -> DataFrame:
        keys = hint_lookup_join(selected.select(col("doc").alias(temp_col)))
        return docs.join(keys, document_key(id_col, text_col) == col(temp_col), "semi")

    unique = canonical.where(col("n_rows") == 1)
    duplicated = canonical.where(col("n_rows") > 1)
    if duplicated.isEmpty():
        return select_source_rows(unique)
    row = struct("*")
    deduped = (
        select_source_rows(duplicated)
        .groupBy(id_col)
        .agg(min_by(row, row.cast("string")).alias(temp_col))
    )
    return select_source_rows(unique).union(deduped.select(f"{temp_col}.*"))


def _find_components(
    docs: DataFrame, method: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return the `doc` key, `n_rows`, `n_shingles` and `component_id` for each id."""
    texts = docs.where(col(id_col).isNotNull()).select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )

    @arrow_udf(SIGNATURE_SCHEMA)
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return method.sign(batches)

    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.save(
            texts.select("doc", compute_signatures("text").alias("set")).select(
                "doc", "set.*"
            )
        )
        documents = signatures.groupBy(col("doc.id").cast("long").alias("doc_id")).agg(
            count("*").alias("n_rows"),
            F.min(struct("doc", "n_shingles", "digest")).alias("row"),
        )
        min_id_agg = {"first_id": combiners.least("doc_id")}
        documents = workspace.save(documents.select("doc_id", "n_rows", "row.*"))
        documents = workspace.save(
            with_group_totals(documents, ["digest"], min_id_agg, salt_by="doc_id")
        )

        has_words = col("n_shingles") > 0
        canonical = documents.where((col("doc_id") == col("first_id")) & has_words)
        sets = signatures.drop("digest").join(
            hint_lookup_join(canonical.select("doc", "doc_id")), "doc"
        )
        sets = workspace.save(sets.dropDuplicates(["doc_id"]))
        groups = _SimilaritySearch(texts, sets, method, workspace).groups()

        groups = hint_lookup_join(
            groups.select(col("doc_id").alias("first_id"), "group")
        )
        component = coalesce("group", when(has_words, col("first_id")), "doc_id")
        labelled = documents.join(groups, "first_id", "left").withColumn(
            "component_id", component
        )
        return materialize(
            labelled.select("doc", "n_rows", "n_shingles", "component_id")
        )


class _SimilaritySearch:
    """Similarity self-join over the distinct shingle `sets` of `texts`."""

    def __init__(
        self, texts: DataFrame, sets: DataFrame, method: MinHash, workspace: Workspace
    ):
        self._texts = texts
        self._sets = sets
        self._method = method
        self._work = workspace
        self._prefixes = workspace.save(self._find_prefixes())

    def groups(self) -> DataFrame:
        """Return the `group` of every `doc_id` that may have a match."""
        doc_id = col("doc_id")
        members = self._prefixes.select("doc_id", "n_shingles", doc_id.alias("group"))
        members = members.withColumn("weight", lit(1))
        probe_budget = self._prefixes.agg(F.sum(size("prefix"))).first()[0] or 0
        prev_n_probes = None
        while True:
            singleton_cells = members.withColumn("cell", doc_id)
            links = self._confirm(self._best_matches(singleton_cells), singleton_cells)
            members = self._weighed(merge_groups(members, links, self._work))
            long_lists = self._work.save(self._long_lists(members))
            n_probes = long_lists.agg(F.sum("visits")).first()[0] or 0
            # Repeat while the exhaustive pass is over budget and each round halves its cost.
            if n_probes <= probe_budget or (
                prev_n_probes and n_probes > prev_n_probes / 2
            ):
                break
            prev_n_probes = n_probes
        members = self._in_cells(members, long_lists)
        links = self._confirm(self._all_matches(members, long_lists), members)
        return merge_groups(members, links, self._work)

    def _find_prefixes(self) -> DataFrame:
        """Return each document's `prefix`, limited to terms shared with another document."""
        width = self._method.coordinates
        threshold = self._method.min_collisions

        def encode_term(coordinate: Column, value: Column) -> Column:
            return (value.cast("long") * width + coordinate).alias("term")

        postings = self._sets.select("doc_id", posexplode("signature"))
        postings = postings.select("doc_id", encode_term(col("pos"), col("col")))
        lengths = self._work.save(
            postings.groupBy("term").count().where(col("count") > 1)
        )
        # A packed sort key orders a document's terms by posting list length, then coordinate.
        sort_key = (col("count") * width + pmod("term", lit(width))).alias("rarity")
        shared = postings.join(lengths.hint("shuffle_hash"), "term").select(
            "doc_id", sort_key
        )
        ordered = shared.repartition("doc_id").groupBy("doc_id")
        ordered = ordered.agg(sort_array(collect_list("rarity")).alias("shared"))
        shortest = F.slice("shared", 1, size("shared") - threshold + 1).alias(
            "shortest"
        )
        prefixes = ordered.where(size("shared") >= threshold).select("doc_id", shortest)

        def build_prefix_entry(sort_key: Column) -> Column:
            coordinate = (sort_key % width).cast("int")
            length = floor(sort_key / width).alias("length")
            return struct(encode_term(coordinate, col("signature")[coordinate]), length)

        return self._sets.join(prefixes.hint("shuffle_hash"), "doc_id").select(
            "doc_id",
            "sketch",
            "n_shingles",
            transform("shortest", build_prefix_entry).alias("prefix"),
        )

    def _entries(self, members: DataFrame) -> DataFrame:
        labelled = self._prefixes.join(
            hint_lookup_join(members.drop("n_shingles")), "doc_id"
        )
        return labelled.select("*", inline("prefix")).drop("prefix")

    def _best_matches(self, members: DataFrame) -> DataFrame:
        """Return the cell of each document's best match, searching one tile per posting list."""
        matches = self._merge(_assign_home_tile(self._entries(members)), best_only=True)
        best_cell = F.max(struct("collisions", "cell"))["cell"]
        return matches.groupBy("doc_id").agg(best_cell.alias("cell"))

    def _long_lists(self, members: DataFrame) -> DataFrame:
        """Compute statistics for long posting lists that span multiple groups.

        Each row has the `largest` group, that group's `size`, the number of `tiles`, and the
        number of tile probes the other groups need (`visits`).
        """
        entries = self._entries(members).where(col("length") > TILE)
        n_tiles = _partition_count(F.sum("count") / TILE)
        return (
            entries.groupBy("term", "group")
            .count()
            .groupBy("term")
            .agg(
                F.max(struct("count", "group"))["group"].alias("largest"),
                F.max("count").alias("size"),
                n_tiles.alias("tiles"),
                ((F.sum("count") - F.max("count")) * n_tiles.cast("double")).alias(
                    "visits"
                ),
            )
            .where(col("visits") > 0)
        )

    def _all_matches(self, members: DataFrame, long_lists: DataFrame) -> DataFrame:
        """Return all cells in which each document has a candidate from another group.

        The largest group in a long list is build-side only. All other entries probe every tile.
        """
        entries = self._entries(members)
        short_entries = _assign_home_tile(entries.where(col("length") <= TILE))
        long_entries = entries.where(col("length") > TILE).join(
            hint_lookup_join(long_lists), "term"
        )
        home_tile = _hash_partition_id(col("tiles"))
        is_probe = col("group") != col("largest")
        tiles = when(is_probe, sequence(lit(0), col("tiles") - 1)).otherwise(
            array(home_tile)
        )
        long_entries = long_entries.withColumn("tile", explode(tiles))
        long_entries = long_entries.withColumns(
            {"hosts": col("tile") == home_tile, "probes": is_probe}
        )
        matches = self._merge(
            short_entries.union(long_entries.select(short_entries.columns)),
            best_only=False,
        )
        return matches.drop("collisions").distinct()

    def _merge(self, entries: DataFrame, best_only: bool) -> DataFrame:
        postings = spread(entries.drop("length"), "term", "tile")
        postings = postings.sortWithinPartitions(
            "term", "tile", desc("hosts"), "n_shingles", "doc_id"
        )
        return postings.mapInArrow(
            partial(self._method.merge_lists, best_only=best_only), PROBE_SCHEMA
        )

    def _confirm(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Return verified links for `probes`. Each text is shuffled once per cell, not per pair."""
        probes = self._work.save(probes).withColumn("hosts", lit(False))
        build_side = members.join(probes.select("cell").distinct(), "cell", "semi")
        assignments = self._work.save(
            probes.union(build_side.select("doc_id", "cell", lit(True)))
        )

        candidates = members.select("doc_id", "group").join(
            assignments, "doc_id", "semi"
        )
        candidates = hint_lookup_join(self._work.save(candidates))
        sets = self._sets.join(candidates, "doc_id", "semi").select("doc", "signature")
        texts = self._texts.join(candidates, col("doc.id") == col("doc_id"))
        contents = texts.join(sets, "doc").drop("doc").dropDuplicates(["doc_id"])
        cells = spread(assignments.join(contents, "doc_id"), "cell")
        cells = cells.sortWithinPartitions("cell", desc("hosts"))
        return cells.mapInArrow(self._method.confirm, LINK_SCHEMA)

    def _weighed(self, members: DataFrame) -> DataFrame:
        """Return `members` with `weight` set to the size of each member's group."""
        size_agg = {"weight": combiners.count()}
        return self._work.save(
            with_group_totals(members.drop("weight"), ["group"], size_agg, "doc_id")
        )

    def _in_cells(self, members: DataFrame, long_lists: DataFrame) -> DataFrame:
        """Assign each member to a `cell` for verification.

        Each group has its own cells, except that documents in long posting lists share the cells
        of the largest group in those lists. This also avoids materializing all pairs for a large
        cluster of candidates that fall below the similarity threshold.
        """
        long_entries = self._prefixes.select("doc_id", inline("prefix")).where(
            col("length") > TILE
        )
        long_entries = long_entries.join(hint_lookup_join(long_lists), "term").groupBy(
            "doc_id"
        )
        clusters = long_entries.agg(
            F.max(struct("size", "largest"))["largest"].alias("crowd")
        )
        members = members.join(clusters, "doc_id", "left")
        members = members.withColumn("crowd", coalesce("crowd", "group"))
        load = combiners.Combiner(col("n_shingles") + self._method.coordinates, F.sum)
        members = with_group_totals(
            members, ["crowd"], {"load": load}, salt_by="doc_id"
        )
        partition_id = _hash_partition_id(_partition_count(col("load") / CELL_SHINGLES))
        members = members.withColumn("cell", xxhash64("crowd", partition_id))
        return self._work.save(members.drop("crowd", "load"))


def _partition_count(target: Column) -> Column:
    """Round down to a power of two (minimum 1), so tiles and cells nest and limit probe fan-out."""
    return F.pow(2, floor(log2(greatest(target, lit(1))))).cast("long")


def _hash_partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions)


def _assign_home_tile(entries: DataFrame) -> DataFrame:
    """Assign each entry to one tile of its posting list, on both the build and probe sides."""
    tile = pmod(xxhash64("doc_id", "term"), ceil(col("length") / TILE))
    return entries.withColumns({"tile": tile, "hosts": lit(True), "probes": lit(True)})
