"""Connected components of a graph held in a table, by min-label stars.

Each round points every node at the smallest node it can see: first the larger
neighbours of a node, then the smaller ones.  Rounds end when the links no
longer change; their number grows with the logarithm of the longest path.  Only
two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.common import fresh_path, remove_path


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    ways = _both_ways(links)
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (ways.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``) but the
    smallest of each component, which is the component's name.

    Self-links and repeated links are allowed.  Each round's links are written
    to the shared folder and the round before is removed.
    """
    spark = links.sparkSession
    state, before, last = links.select("a", "b"), None, None
    while True:
        state = _small_star(_large_star(state)).filter("a != b").distinct()
        path = fresh_path(spark, "links")
        state.write.parquet(path)
        state = spark.read.schema("a long, b long").parquet(path)
        now = tuple(state.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if last:
            remove_path(spark, last)
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, last = now, path
