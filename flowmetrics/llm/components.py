"""Connected components of large graphs with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.groups import join_groups
from flowmetrics.llm.storage import saved


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node that each node of ``edges`` reaches.

    Alternately every node passes its smallest neighbour on to its larger
    neighbours and to its smaller ones, until all edges lead straight to the
    smallest node of their component. Neighbours are reduced to a minimum before
    they are shuffled and nodes with very many edges are joined by broadcast, so
    no task gets all edges of one. Each round is written to shared storage.

    Returns ``node`` and ``component``. Edges with a null end and loops are left
    out, repeated edges count once, and nodes without other edges don't appear.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    links = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).withColumn("low", F.least("a", "low"))
        large = join_groups(both.where("b > a"), lowest, "a", 2 * links.count()).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large.distinct(), "links")

        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        joined = join_groups(large, lowest, "a", large.count())
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(lowest.select("a", F.col("low").alias("b")))
        small = saved(small.distinct(), "links")

        ends = small.select(F.col("a").alias("end")).distinct()
        open_ends = small.join(ends, small["b"] == ends["end"], "left_semi")
        several = small.groupBy("a").count().where("count > 1")
        links = small
        if open_ends.isEmpty() and several.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
