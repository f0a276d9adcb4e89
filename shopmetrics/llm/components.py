"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one ordered type; direction, repeats and
    links of a node to itself don't matter. Returns node and component for
    every node that a link names. Each pass ties the larger neighbours of a
    node to its smallest one, then its smaller neighbours likewise, until every
    node hangs on the smallest of its component (Kiveris et al., 2014).
    A node's neighbours are never gathered: only their minimum is.
    """
    a, b = links.columns
    edges = staged(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node > component").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        large = staged(large, "links")
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(F.col("component")).alias("node"), F.col("least").alias("component"))
        edges = staged(small.where("node > component").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.union(edges.select("component", "component").distinct())
