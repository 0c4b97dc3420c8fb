"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and in practice it takes about log(n) iterations even for an n-node chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.skew import salted_join
from barhouse.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` pairs for a two-column edge list.

    ``root`` is the minimum node in the component. Root nodes have no row of their own.
    """
    src_col, dst_col = edge_list.columns
    edges = stage(
        edge_list.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _has_converged(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(source.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("has_lower"), F.count("*").alias("degree"))
        .filter((F.col("has_lower") == 1) & (F.col("degree") > 1))
        .isEmpty()
    )
