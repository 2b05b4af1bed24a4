"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import checkpointed, stored


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to the smallest node it knows, itself included."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _smaller_to_smallest(pairs: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of them."""
    least = stored(pairs.groupBy("u").agg(F.min("v").alias("m")))
    moved = pairs.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another node.

    links holds two columns of node numbers in any order; links from a node to
    itself and links with a null count for nothing. Returns `node` and
    `component`, the smallest node it can reach. Each contraction keeps the
    components and at most as many links as before, so the work stays
    proportional to the links; the number of steps grows with the logarithm of
    the longest chain. Each step is checkpointed, and a node with very many
    links has them spread over tasks.
    """
    a, b = links.columns
    pairs = checkpointed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} <> {b}").distinct())
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        pairs = checkpointed(_smaller_to_smallest(checkpointed(_toward_smallest(pairs))).distinct())
    centres = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
