"""Connected components of a link table, computed by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockgap.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is its component's smallest node.

    Alternating star contraction: in turn every node hands its larger neighbours,
    then its smaller ones, to the smallest node it sees. Links never outnumber the
    input's and the rounds grow with the logarithm of the longest chain. Each round
    ends in a checkpoint, so a lost executor repeats one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where(F.col("b") > F.col("a")).join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = smaller.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
