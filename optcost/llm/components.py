"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: integers), root being the smallest node it is connected to.

    Each round first links every node's larger neighbours, then its smaller
    ones, to the smallest node around (large-star and small-star), until
    every edge points to a root.  Neighbourhoods are never gathered: a round
    takes minima per node and joins them back, so a node of any degree is
    spread over tasks.  Nodes without a link are not listed.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = stage(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        around = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(around, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("root")
        )
        large = stage(large.distinct(), "large-star")
        below = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(below, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stage(below.toDF("node", "root").union(small).distinct(), "small-star")
