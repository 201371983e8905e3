"""Connected components of links that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideprep.llm.positions import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the links ``(a, b)``: the smallest node that it
    is connected with. Nodes are numbers; links have no direction.

    Every node in turn hands its smallest neighbour to the larger and then to the
    smaller ones, until each component is a star around its smallest node. The
    number of rounds grows with the logarithm of a component's size.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(smaller.union(lowest).distinct())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("label")).union(pairs.select("b", "b").distinct())
        before = now
