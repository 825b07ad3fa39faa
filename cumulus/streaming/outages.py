"""Outages of stations, corrected as load events arrive.

Kept per station are the stretches of time without an outage.  Events may arrive in any
order and more than once: a late success joins or lengthens stretches, and so shortens,
splits or removes the outage between them.  State grows with outages, not with events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.sources.tables import TableStore
from cumulus.streaming.common import read_stream, run_available

LIMIT_HOURS = 36

OUTAGE_SCHEMA = "station_id BIGINT, last_success TIMESTAMP, next_success TIMESTAMP, hours DOUBLE"

STREAM_LOAD_OUTAGES_SQL = """
WITH s AS (SELECT DISTINCT station_id, event_time AS t FROM load_runs WHERE status = 'SUCCESS'),
g AS (
    SELECT station_id, t AS last_success,
           lead(t) OVER (PARTITION BY station_id ORDER BY t) AS next_success FROM s),
e AS (SELECT *, coalesce(next_success, (SELECT max(event_time) FROM load_runs)) AS until FROM g)
SELECT station_id, last_success, next_success,
       (epoch_us(until) - epoch_us(last_success)) / 3.6e9 AS hours
FROM e WHERE until - last_success > INTERVAL 36 HOUR"""


def _limit():
    return F.make_dt_interval(F.lit(0), F.lit(LIMIT_HOURS))


def success_hours(events: DataFrame) -> DataFrame:
    """First and last success of each station and hour."""
    return (events.filter(F.col("status") == "SUCCESS")
            .groupBy("station_id", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).drop("hour"))


def join_stretches(stretches: DataFrame) -> DataFrame:
    """``station_id, first, last`` with those joined that no outage separates."""
    by_time = Window.partitionBy("station_id").orderBy("first", "last")
    reached = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return (stretches.withColumn("apart", F.when(F.col("first") <= reached + _limit(), 0).otherwise(1))
            .withColumn("stretch", F.sum("apart").over(by_time))
            .groupBy("station_id", "stretch")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch"))


def outages_between(stretches: DataFrame, latest: int) -> DataFrame:
    """The time between successive stretches, and from the last one to ``latest`` if too long.

    ``latest`` counts microseconds since 1970.
    """
    following = F.lead("first").over(Window.partitionBy("station_id").orderBy("first"))
    until = F.coalesce("next_success", F.timestamp_micros(F.lit(latest)))
    return (stretches.withColumn("next_success", following)
            .filter(until > F.col("last") + _limit())
            .select("station_id", F.col("last").alias("last_success"), "next_success",
                    ((F.unix_micros(until) - F.unix_micros("last")) / 3.6e9).alias("hours")))


def apply_events(batch: DataFrame, store: TableStore) -> None:
    """Add a micro-batch of events; applying it again changes nothing."""
    stretches = success_hours(batch)
    latest = batch.agg(F.max("event_time").alias("latest"))
    if store.exists("success_stretches"):
        stretches = stretches.unionByName(store.read("success_stretches"))
        latest = latest.unionByName(store.read("latest_event")).agg(F.max("latest").alias("latest"))
    with store.change():
        store.replace(join_stretches(stretches), "success_stretches")
        store.replace(latest, "latest_event")


def stream_load_outages(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Stream ``load_runs`` and report every station's outages of more than 36 hours.

    Staging holds future hours, so its freshness does not show that loads stopped.  A
    restart resumes from the checkpoint.  An outage that still lasts has no
    ``next_success`` and is measured up to the latest event of any station.
    """
    store = store or TableStore.for_job(spark, "stream_load_outages")
    writer = read_stream(spark, data_dir, "load_runs").writeStream.foreachBatch(
        lambda batch, batch_id: apply_events(batch, store))
    run_available(writer, store.path("_checkpoints/outages"))
    if not store.exists("success_stretches"):
        return spark.createDataFrame([], OUTAGE_SCHEMA)
    latest = store.read("latest_event").select(F.unix_micros("latest")).first()[0]
    return outages_between(store.read("success_stretches"), latest)
