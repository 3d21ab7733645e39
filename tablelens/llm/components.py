"""Connected components of a graph given as links, by alternating star contractions.

Each round points every node at its smallest neighbour, first among larger neighbours (large star),
then among smaller ones (small star). The links turn into stars around each component's smallest
node after a number of rounds that grows with the logarithm of the graph's size. Only links that
exist are stored, and no component is ever gathered in one task: the smallest neighbour is a
partially aggregated minimum that is joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.staging import staged


def _contract(pairs: DataFrame, keep) -> DataFrame:
    """Link each ``other`` that ``keep`` accepts to the smallest neighbour of its ``node``, the node
    itself included."""
    smallest = staged(pairs.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low")),
                      "star-minima")
    return pairs.where(keep).join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node that has a link to another node; ``component`` is the
    smallest node of its component.

    ``left`` and ``right`` name the two end columns, of one orderable type. Links in either
    direction, repeated links and links from a node to itself are allowed; links with a null end are
    ignored. Nodes without links to others are absent, and no links give an empty table."""
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("other"))
    edges = staged(ends.where("node <> other")
                   .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .distinct(), "links")
    state = (0, None)
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = staged(_contract(both, F.col("other") > F.col("node")).where("node <> other").distinct(), "large-star")
        # each node keeps a link to its smallest neighbour, and its other smaller neighbours follow it
        own = large.groupBy("node").agg(F.min("other").alias("other"))
        edges = staged(_contract(large, F.lit(True)).where("node <> other").unionByName(own).distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(centres)
