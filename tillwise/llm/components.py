"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.textarrays import keep_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node that links (columns ``a``, ``b``) connect it with.

    Each round hangs every node's neighbours on the smallest of them, first the larger neighbours,
    then the smaller ones, until all links point to roots. That takes about as many rounds as the
    longest chain has binary digits. Nodes without links to others are not returned.
    """
    edges = keep_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = edges.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = keep_table(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
