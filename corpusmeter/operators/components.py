"""Connected components of large graphs, by contracting neighbourhoods to stars.

Each round links the neighbours of every node to the smallest of them, first
the larger neighbours, then the smaller ones.  The number of rounds grows with
the logarithm of the graph's size and not with the length of its chains; the
loop ends when every component is a star around its smallest node.  Smallest neighbours are aggregates
combined map-side, and a node with very many links is split over tasks when
they are joined back.  Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut, join_groups


def _smallest(links: DataFrame) -> DataFrame:
    """``(a, low, n)``: the smallest of each node ``a`` and its neighbours ``b``, and how many links it has."""
    return cut(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"), F.count(F.lit(1)).alias("n")))


def link_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; the label is the
    smallest node of its component.  Links may point either way, repeat, or
    join a node to itself."""
    nodes = cut(links.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = cut(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both)
        # All components are stars once no node with a smaller neighbour has any other.
        n, most, open_nodes = low.agg(F.sum("n"), F.max("n"), F.count_if((F.col("n") > 1) & (F.col("low") < F.col("a")))).first()
        if not open_nodes:
            break
        larger = join_groups(both, low, "a", "n", totals=(n, most)).where("b > a")
        links = cut(larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smaller = join_groups(links, _smallest(links), "a", "n")
        pairs = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        links = cut(smaller.select(F.inline(pairs)).where("a > b").distinct())
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )


def connected_components(edges: DataFrame, node: str, value: str) -> DataFrame:
    """``(node, label)`` for nodes linked through shared values, for example
    URLs through content digests; the label is the smallest node of the component."""
    pairs = cut(edges.select(F.col(node).alias("a"), F.col(value).alias("value")).distinct())
    firsts = cut(pairs.groupBy("value").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")))
    links = join_groups(pairs, firsts, "value", "n").select("a", "b")
    return link_components(links).withColumnRenamed("node", node)
