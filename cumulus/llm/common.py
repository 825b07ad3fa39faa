"""Pieces shared by the text operators: table access, stored steps, offsets."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.session import shared_dir
from cumulus.sources.tables import table_path

# White space is the ASCII kind only; a word is anything between it.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
MOST_BROADCAST = 10_000       # rows of large groups that go to every worker


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_of(column: str) -> Column:
    """A text column in which null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def fresh_path(spark: SparkSession, step: str) -> str:
    """A new folder for one step's files, in the folder all machines share."""
    return f"{shared_dir(spark)}/cumulus-text/{step}-{uuid.uuid4().hex}"


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written copy.

    Later steps then read narrow files instead of repeating the work on whole
    texts, and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = fresh_path(spark, step)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with :func:`fresh_path`."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner",
                size: str = "group_size") -> DataFrame:
    """Join ``rows`` to their group's row; ``groups`` has one row and a ``size`` per key.

    Keys that hold more than one row in ``MOST_BROADCAST`` are at most that many, so
    their group's rows are broadcast, and however many rows share such a key, they
    stay where they are.  The rest meet in a shuffle.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * MOST_BROADCAST > total
    found = rows.join(F.broadcast(groups.filter(large).withColumn("_large", F.lit(True))), key, "left")
    rest = found.filter("_large is null").select(*rows.columns)
    return found.filter("_large").drop("_large").unionByName(
        rest.join(groups.filter(~large).hint("merge"), key, how))


def with_offsets(df: DataFrame, group: str, bucket: Column, order: list[Column],
                 size: Column, name: str) -> DataFrame:
    """Add ``name``: the summed ``size`` of the rows before each row in its group.

    ``bucket`` must rise with ``order``.  Sums are taken per bucket first, then
    across the few buckets of a group, then inside each bucket, so a group that
    holds a third of all rows still spreads over many tasks.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_size", size)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_bucket").agg(F.sum("_size").alias("_sum"))
              .select(group, "_bucket",
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    # A merge join deals rows out as the window needs them, so nothing moves twice.
    return (rows.join(starts.hint("merge"), [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.coalesce(
                F.sum("_size").over(inside), F.lit(0)))
            .drop("_bucket", "_size", "_start"))
