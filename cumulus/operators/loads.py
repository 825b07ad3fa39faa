"""Per-load views of the raw log and of load events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with identical repeats counted once.

    Repeats share their ``row_id`` (and load).  Deduplication aggregates by
    (load, row id) with a map-side combine, so a load holding a large share
    of all rows still spreads over many tasks.
    """
    return raw.dropDuplicates(["load_id", "row_id"])


def per_load_quality(raw: DataFrame, lo: float = -50.0, hi: float = 60.0,
                     mostly: float = 0.99) -> DataFrame:
    """One row per load: size, span and temperature quality.

    Passes when no temperature is null and at most ``1 - mostly`` of the
    non-null temperatures lie outside ``[lo, hi]``.
    """
    t = F.col("temperature_2m")
    agg = (distinct_raw(raw).groupBy("load_id")
           .agg(F.count("*").alias("rows"),
                F.count_distinct("station_id").alias("stations"),
                F.min("ts_utc").alias("first_hour"),
                F.max("ts_utc").alias("last_hour"),
                F.count_if(t.isNull()).alias("null_temperature"),
                F.count_if(t.isNotNull() & ~t.between(lo, hi)).alias("out_of_range"),
                F.count(t).alias("_checked")))
    passed = ((F.col("null_temperature") == 0)
              & (F.col("out_of_range") <= F.lit(1.0 - mostly) * F.col("_checked")))
    return agg.withColumn("passed", passed).drop("_checked")


def load_outcomes(events: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile each (load, station)'s final event with the rows it wrote.

    ``final_status`` is the latest SUCCESS or FAILURE event (ties to the
    larger event id); ``reported_rows`` its ``rows_written`` when it is a
    success; ``raw_rows`` the distinct raw rows of that load and station.
    Repeated events and rows count once.
    """
    # Repeated events are identical rows: a hash aggregate over all columns
    # removes them without sorting the message texts.
    ev = events.distinct()
    terminal = F.col("status").isin("SUCCESS", "FAILURE")
    final = F.max_by(F.struct("status", "rows_written"),
                     F.when(terminal, F.struct("event_time", "event_id")))
    summary = (ev.groupBy("load_id", "station_id")
               .agg(F.min(F.when(F.col("status") == "STARTED", F.col("event_time")))
                    .alias("started_at"),
                    final.alias("_final"),
                    F.count_distinct(F.when(F.col("status") == "FAILURE", F.col("event_id")))
                    .alias("failures")))
    # Two steps so that a hot (load, station) spreads by row id first.
    written = (raw.select("load_id", "station_id", "row_id").distinct()
               .groupBy("load_id", "station_id").agg(F.count("*").alias("raw_rows")))
    out = summary.join(written, ["load_id", "station_id"], "left")
    final_status = F.when(F.col("_final.status").isNotNull()
                          & F.col("_final.status").isin("SUCCESS", "FAILURE"),
                          F.col("_final.status"))
    reported = F.when(final_status == "SUCCESS", F.col("_final.rows_written"))
    raw_rows = F.coalesce("raw_rows", F.lit(0)).cast("bigint")
    return out.select(
        "load_id", "station_id", "started_at",
        final_status.alias("final_status"),
        F.col("failures").cast("bigint").alias("failures"),
        reported.cast("bigint").alias("reported_rows"),
        raw_rows.alias("raw_rows"),
        F.coalesce(reported == raw_rows, F.lit(False)).alias("consistent"))
