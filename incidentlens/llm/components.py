"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import written


def _toward_least(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links ``(high, low)``.

    First every node hands its least neighbour to its higher neighbours, then
    to its lower ones.  Minima are combined before the shuffle and the joins
    carry one small row per node, so a node with very many links is split like
    any other skewed join key.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    large = (
        both.join(least, "high").where("low > high")
        .select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low").distinct()
    )
    floor = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(floor, "high")
    return (
        small.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(floor.select("high", F.col("least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node but the component's own least
    node; ``component`` is that least node.

    Self-links, repeated links and links with a null end count for nothing.
    """
    current = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    state = None
    while True:
        digest = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("sum(cast(low as decimal(38, 0)))")).first()
        if tuple(digest) == state or digest[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = tuple(digest)
        current = written(_toward_least(current), "links")
