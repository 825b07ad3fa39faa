"""Late backfills: loads that revise hours the regular lookback has left behind.

A station's rows in a load are a late backfill when any of their hours lies more
than the lookback before the load began.  Loads without events have no known
beginning and are never late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators import staging
from cumulus.operators.rollup import utc_day
from cumulus.operators.sizing import broadcast_if_small


def load_starts(events: DataFrame) -> DataFrame:
    """``load_id, begun``: each load's earliest event, of any station or status."""
    return events.groupBy("load_id").agg(
        F.min("event_time").cast("timestamp_ntz").alias("begun"))


def late_backfills(raw: DataFrame, events: DataFrame, lookback_days: int = 3) -> DataFrame:
    """``load_id, station_id`` of every late backfill."""
    first = raw.groupBy("load_id", "station_id").agg(F.min("ts_utc").alias("first"))
    oldest = F.col("begun") - F.make_dt_interval(F.lit(lookback_days))
    return (first.join(load_starts(events), "load_id").filter(F.col("first") < oldest)
            .select("load_id", "station_id"))


def impact(raw: DataFrame, late: DataFrame,
           materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per late backfill and UTC day: the hours it changed and the day's mean around it.

    A version of an hour stands from its own load until the next load that has
    one.  Only station-days that a backfill touches leave the scan of the raw log.
    ``materialize`` stores the versions, which are read twice.
    """
    late = broadcast_if_small(late)
    dated = raw.withColumn("day_utc", utc_day("ts_utc"))
    days = dated.join(late, ["load_id", "station_id"], "left_semi").select(
        "station_id", "day_utc").distinct()
    touched = dated.join(broadcast_if_small(days), ["station_id", "day_utc"], "left_semi")
    history = Window.partitionBy("station_id", "ts_utc").orderBy("load_id")
    values = F.struct(*staging.VALUE_COLUMNS)
    versions = materialize(staging.latest_per_key(touched, ["station_id", "load_id"]).select(
        "station_id", "day_utc", "load_id", "temperature_2m",
        F.lead("load_id").over(history).alias("until"),
        (~F.lag(values).over(history).eqNullSafe(values)).alias("changes")))
    changed = (versions.filter("changes").join(late, ["load_id", "station_id"], "left_semi")
               .groupBy("load_id", "station_id", "day_utc")
               .agg(F.count("*").alias("changed_hours")))
    standing = versions.select("station_id", "day_utc", "temperature_2m", "until",
                               F.col("load_id").alias("since"))
    before = (F.col("since") < F.col("load_id")) & (
        F.col("until").isNull() | (F.col("until") >= F.col("load_id")))
    after = (F.col("since") <= F.col("load_id")) & (
        F.col("until").isNull() | (F.col("until") > F.col("load_id")))
    means = (changed.join(standing, ["station_id", "day_utc"]).filter(before | after)
             .groupBy("load_id", "station_id", "day_utc", "changed_hours")
             .agg(F.avg(F.when(before, F.col("temperature_2m"))).alias("avg_before"),
                  F.avg(F.when(after, F.col("temperature_2m"))).alias("avg_after")))
    return means.withColumn("avg_change", F.round(F.col("avg_after") - F.col("avg_before"), 6))


def repaired_hours(raw: DataFrame, late: DataFrame, target: DataFrame,
                   lookback_days: int = 3) -> DataFrame:
    """Staged rows for the backfilled hours that the regular refresh no longer reads.

    Each is the latest version of its hour, from whichever load.  Stations
    without staged rows are left to the regular refresh.
    """
    cutoffs = broadcast_if_small(staging.latest_cutoffs(target, lookback_days=lookback_days))
    hours = (raw.join(broadcast_if_small(late), ["load_id", "station_id"], "left_semi")
             .join(cutoffs, "station_id").filter(F.col("ts_utc") < F.col("_cutoff"))
             .select("station_id", "ts_utc").distinct())
    return staging.full_refresh(raw.join(broadcast_if_small(hours), ["station_id", "ts_utc"],
                                         "left_semi"))
