"""Continuous ingestion: arriving payloads appended to the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import quality
from cumulus.plans.ingest import INGEST_COLUMNS
from cumulus.sources import payloads as pl
from cumulus.sources.raw_log import HIGH_SCHEMA, RawLog
from cumulus.sources.tables import TableStore, read_table
from cumulus.streaming.common import read_stream, run_available


LOAD_IDS_SCHEMA = "fetch_id BIGINT, load_id BIGINT, fetch_date DATE, batch_id BIGINT"


def ingest_batch(batch: DataFrame, batch_id: int, log: RawLog, store: TableStore,
                 floor: int) -> None:
    """Append one micro-batch of payloads as new loads.

    Every output of the batch is written as partition ``batch_id`` of its
    table, so a replayed batch overwrites its own output.  Fetches appended
    by earlier batches are skipped: the fetch-to-load table is partitioned
    by fetch date and copies of a fetch share their fetch time, so only the
    batch's dates are read.  New load ids start above the high-water mark of
    earlier batches, a table with one row per batch.
    """
    parsed = pl.parse_payloads(batch).persist()
    try:
        store.overwrite_partitions(pl.quarantine_reasons(parsed)
                                   .withColumn("batch_id", F.lit(batch_id)),
                                   "quarantined_fetches", ["batch_id"])
        fresh = parsed.filter("usable").withColumn("fetch_date", F.to_date("fetched_at"))
        after = floor
        if store.exists("load_ids"):
            dates = [r[0] for r in fresh.select("fetch_date").distinct().collect()]
            earlier = (store.read("load_ids", LOAD_IDS_SCHEMA)
                       .filter(F.col("fetch_date").isin(dates) & (F.col("batch_id") < batch_id)))
            fresh = fresh.join(earlier.select("fetch_id"), "fetch_id", "left_anti")
        if store.exists("load_id_high"):
            # Written by the raw log for each appended batch.
            top = (store.read("load_id_high", HIGH_SCHEMA).filter(F.col("ingest_batch") < batch_id)
                   .agg(F.max("high")).first()[0])
            after = max(after, int(top)) if top is not None else after
        ordered = fresh.select("fetch_id", "fetch_date", "fetched_at").orderBy("fetched_at",
                                                                              "fetch_id")
        ids = ordered.select("fetch_id", "fetch_date",
                             (F.lit(after + 1) + F.monotonically_increasing_id())
                             .alias("load_id"),
                             F.lit(batch_id).alias("batch_id"))
        store.overwrite_partitions(ids, "load_ids", ["fetch_date", "batch_id"])
        ids = (store.read("load_ids", LOAD_IDS_SCHEMA).filter(F.col("batch_id") == batch_id)
               .select("fetch_id", "load_id"))
        rows = pl.explode_hourly(fresh).join(ids, "fetch_id").select(
            "fetch_id", "pos", pl.row_id("load_id", "fetch_id", "pos").alias("row_id"),
            "load_id", "station_id", "ts_utc", "latitude", "longitude", "temperature_2m",
            pl.humidity_integer("relative_humidity_2m").alias("relative_humidity_2m"),
            "precipitation", "wind_speed_10m")
        appended = log.append(rows, batch=batch_id)
        checks = quality.run_checks(appended, quality.raw_basic_suite())
        store.overwrite_partitions(checks.withColumn("batch_id", F.lit(batch_id)),
                                   "raw_basic_checks", ["batch_id"])
    finally:
        parsed.unpersist()


def stream_ingest_payloads(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """Continuously append arriving payloads to the raw log as new loads.

    Survives stops and restarts: the checkpoint records which payload files
    were processed, each batch's writes are replay-safe, and a fetch seen
    again after a restart is skipped.  Returns every row appended so far.
    """
    store = store or TableStore.for_job(spark, "stream_ingest_payloads")
    log = RawLog(read_table(spark, data_dir, "raw_hourly"), store)
    floor = log.base_max_load_id()

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, log, store, floor)

    stream = read_stream(spark, data_dir, "payloads")
    run_available(stream.writeStream.foreachBatch(write), store.path("_checkpoints/ingest"))
    appended = log.appended(with_lineage=True)
    if appended is None:
        return spark.createDataFrame([], ", ".join([
            "fetch_id BIGINT", "pos INT", "row_id STRING", "load_id BIGINT", "station_id BIGINT",
            "ts_utc TIMESTAMP_NTZ", "latitude DOUBLE", "longitude DOUBLE",
            "temperature_2m DOUBLE", "relative_humidity_2m BIGINT", "precipitation DOUBLE",
            "wind_speed_10m DOUBLE"]))
    return appended.select(*INGEST_COLUMNS)
