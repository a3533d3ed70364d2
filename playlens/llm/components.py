"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` has columns ``a`` and ``b``. Large-star and small-star steps alternate: each points a
    node's neighbours at the smallest node it knows, so a long chain shrinks to a star in a
    number of rounds that follows its length's logarithm. Each round's links are stored, and
    only their count and a checksum reach the driver. Links from a node to itself are ignored.
    """
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = stored(links, "links"), None
    while before != (now := _state(links)):
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
        links = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
