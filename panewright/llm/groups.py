"""Uniting groups along links. Tasks run built-in functions only.

The links are contracted step by step: every node takes the name of the first in its neighbourhood,
in an order that is drawn anew each time, and links within one name vanish. See Bögeholz et al.,
"In-database Connected Component Analysis" (ICDE 2020). Most groups of duplicates are pairs or
stars, which are gone after a step or two; chains take logarithmically many. A step takes as many
queries for ten links as for millions, so the last few that the steps leave are united in memory.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, when, xxhash64

from panewright.llm.frames import Workspace, hint_join_by_size
from panewright.operators.transforms import fan_out

# The tables of a step are written by one task for this many links, so that they shrink with them.
LINKS_PER_TASK = 50_000

# Steps go on until they leave at most this many links.
LAST_LINKS = 10_000

# What the names of a link's two ends take in a hash table.
_BYTES_PER_LINK = 128


def merge_groups(members: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """`members`, with each `group` renamed to the least that a chain of `links` joins it to.

    A link names two groups as `one` and `other`.
    """

    def save(rows: DataFrame, n_links: int) -> DataFrame:
        return work.save(rows.coalesce(n_links // LINKS_PER_TASK + 1))

    def save_names(rows: DataFrame, n_links: int) -> DataFrame:
        return hint_join_by_size(save(rows, n_links), n_links * _BYTES_PER_LINK)

    steps, links = [], work.save(links)
    while count := links.count():
        if steps and count <= LAST_LINKS:
            steps.append((save_names(_roots(links), count), count))
            break
        steps.append(
            (
                names := save_names(
                    _find_min_hash_neighbours(links, len(steps)), count
                ),
                count,
            )
        )
        links = save(
            _get_cross_group_links(_remap_values(links, names, "one", "other")), count
        )
    if not steps:
        return members

    names, count = steps.pop()
    for earlier, count in reversed(steps):
        names = save_names(_remap_values(earlier, names, "name"), count)
    least = save_names(names.groupBy("name").agg(F.min("node").alias("least")), count)
    names = save_names(_remap_values(names, least, "name"), count)
    return work.save(_remap_values(members, names, "group"))


def _get_cross_group_links(links: DataFrame) -> DataFrame:
    ends = F.least("one", "other").alias("one"), greatest("one", "other").alias("other")
    return links.where(col("one") != col("other")).select(*ends).distinct()


def _find_min_hash_neighbours(links: DataFrame, step: int) -> DataFrame:
    """Each `node` with its new `name`: the one with the least hash of it and its neighbours."""
    one, other = col("one"), col("other")
    draws = xxhash64(lit(step), one), xxhash64(lit(step), other)
    first = when(draws[0] < draws[1], one).otherwise(other)
    drawn = links.withColumns({"first": first, "draw": F.least(*draws)})
    ends = fan_out(drawn, ["first", "draw"], {"node": one}, {"node": other})
    return ends.groupBy("node").agg(min_by("first", "draw").alias("name"))


def _roots(links: DataFrame) -> DataFrame:
    """Each `node` of a few `links`, with one `name` for all that they join."""
    parents = {}

    def root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for one, other in links.collect():
        parents[root(one)] = root(other)
    names = pa.table({"node": list(parents), "name": [root(node) for node in parents]})
    schema = links.select("one", "other").toDF("node", "name").schema
    return links.sparkSession.createDataFrame(names, schema)


def _remap_values(rows: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """Replace the values of `columns` that the first column of `names` holds by its second."""
    for column in columns:
        joined = rows.join(names.toDF(column, "renamed"), column, "left")
        rows = joined.withColumn(column, coalesce("renamed", column)).select(
            rows.columns
        )
    return rows
