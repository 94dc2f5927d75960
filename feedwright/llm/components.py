"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node that it is connected to.

    `edges` has the longs `a` and `b`; direction, repeats and loops do not
    matter.  Returns node and component for all nodes that have an edge to
    another.  Each round links every node's larger neighbours, then its smaller
    ones, to its smallest neighbour; the rounds needed grow with the logarithm
    of the longest path.  Nodes with very many neighbours are summed before
    shuffling and their edges split by adaptive joins.
    """
    links = materialise(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct()
    )
    state = None
    while True:
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if new == state:
            break
        state = new
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        )
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        links = materialise(
            larger.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least")).distinct()
        )
    centres = links.select("low").distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres.select("low", "low"))
