"""Connected components of a graph given as a table of links, found by joins alone.

Each round points every node and its neighbours at the smallest neighbour, once upwards and
once downwards ("large star" and "small star"), until nothing changes: a few rounds, growing
with the logarithm of the longest path. No row holds more than one link, so a node with very
many links is never gathered in one place, and Spark can split the joins on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.staging import run_folder


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _stars(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).withColumn("m", F.least("a", "m"))
    large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    low = _smallest_neighbour(large)
    pairs = large.join(low, "a")
    small = pairs.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each node of links (a, b): the smallest node that it is joined to.

    Links of a node to itself, repeated ones and those with a null end count for nothing;
    nodes without another link are absent.
    """
    spark = links.sparkSession
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        path = run_folder(spark, "component_links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before, links = now, _stars(links)
