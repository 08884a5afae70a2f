"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node that has an edge: ``node``, ``root`` (the smallest node of its component).

    ``edges`` has two columns of long node ids, in either direction, with repeats allowed.
    Large-star and small-star steps alternate until every node points at its root
    (Kiveris et al., 2014); the number of rounds grows with the logarithm of the
    longest chain. Each step is a grouped minimum, which combines before its shuffle, and a
    join on the node, whose skew Spark can split; no task gathers a component.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    links, before = checkpointed(links), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
        links = checkpointed(small.where("u != v").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = links.select("v").distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("v", "v"))
