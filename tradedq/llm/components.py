"""Distributed union-find: connected components of a link table by alternating stars.

Each pass points the larger neighbours of every node at its smallest neighbour, then does the
same for the smaller neighbours. The links shrink to one star per component after a number
of passes that grows with the logarithm of the component's size. Only minima are gathered
per node, so a node with very many links never meets its neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedq.session import checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link to another; component is the smallest node.

    Null ends, loops and repeated links are ignored. An empty table gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    high, low = F.greatest(left, right), F.least(left, right)
    edges = (
        links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .select(high.alias("node"), low.alias("component"))
        .distinct()
        .checkpoint()
    )
    state = _digest(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        previous, state = state, _digest(edges)
        if state == previous:
            break
    return edges


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node and its neighbours."""
    both = edges.select("node", F.col("component").alias("other")).union(edges.select("component", "node"))
    # Stored, so that the join shuffles it anew and can split the links of a hub over tasks.
    smallest = both.groupBy("node").agg(F.min("other").alias("first")).checkpoint()
    return (
        both.where(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("node"), F.least("node", "first").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its neighbours below it to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("first"))
    moved = edges.join(smallest, "node").where(F.col("component") != F.col("first")).select(F.col("component").alias("node"), F.col("first").alias("component"))
    return moved.union(smallest.select("node", F.col("first").alias("component"))).distinct()
