"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
grows with the logarithm of a component's size, not with its diameter. Each step only needs every
node's minimum neighbour, computed by salted aggregation to spread high-degree nodes across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    when,
)

from panewright.operators import combiners
from panewright.operators.skew import with_group_totals
from panewright.operators.transforms import fan_out
from panewright.storage import cut_lineage


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node.

    A self-loop or a pair with one null endpoint adds a node but no edge.
    """
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    pairs = cut_lineage(pairs.select(*endpoints).where(isnotnull("low")).distinct())
    edges = pairs.where(col("high") != col("low"))
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))

    nodes = _symmetrize_edges(pairs).select("node").distinct()
    roots = edges.select(col("high").alias("node"), "low")
    return nodes.join(roots, "node", "left").select(
        "node", coalesce("low", "node").alias("component")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    return fan_out(
        edges, [], {"node": high, "neighbour": low}, {"node": low, "neighbour": high}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    measures = {"least": combiners.least("neighbour")}
    with_min = with_group_totals(
        _symmetrize_edges(edges), ["node"], measures, salt_by="neighbour"
    )
    new_endpoints = [
        col("neighbour").alias("high"),
        least("least", "node").alias("low"),
    ]
    return (
        with_min.where(col("neighbour") > col("node")).select(*new_endpoints).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    with_min = with_group_totals(
        edges, ["high"], {"least": combiners.least("low")}, salt_by="low"
    )
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return with_min.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    is_unconverged = (count("*") > 1) & bool_or(col("neighbour") < col("node"))
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()
