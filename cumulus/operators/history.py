"""The raw log as it stood at earlier times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators import staging
from cumulus.operators.rollup import utc_day
from cumulus.operators.sizing import broadcast_if_small

RUN_AT = dt.timedelta(hours=2, minutes=15)


def daily_runs(events: DataFrame, at: dt.timedelta = RUN_AT) -> list[dt.datetime]:
    """A run time (UTC, without zone) on every date from the first event's to the last's."""
    first, last = events.agg(F.min("event_time").cast("timestamp_ntz"),
                             F.max("event_time").cast("timestamp_ntz")).first()
    if first is None:
        return []
    midnight = dt.datetime.combine(first.date(), dt.time())
    return [midnight + dt.timedelta(days=n) + at for n in range((last.date() - first.date()).days + 1)]


def known_days(raw: DataFrame, starts: DataFrame, runs: Sequence[dt.datetime],
               materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``run_time, station_id, day_utc, avg_temp_2m`` as each daily run would have rolled it up.

    A version of an hour stands from the first run that knows it until a run that
    knows a later one.  Days are averaged once per stretch of runs between two
    changes, and only these daily rows are repeated for each run.  ``materialize``
    stores the standing hours, which are read twice.
    """
    ends = (F.lit(str(run)).cast("timestamp_ntz") for run in (runs[0], runs[-1]))
    times = F.sequence(*ends, F.make_dt_interval(F.lit(1)))
    first_run = F.size(F.filter(times, lambda t: t < F.col("begun")))
    known = broadcast_if_small(starts.select("load_id", first_run.alias("since"))
                               .filter(F.col("since") < len(runs)))
    later = (Window.partitionBy("station_id", "ts_utc").orderBy(F.desc("load_id"), F.desc("row_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    standing = materialize(
        raw.join(known, "load_id")
        .withColumn("until", F.coalesce(F.min("since").over(later), F.lit(len(runs))))
        .filter("since < until")
        .select("station_id", utc_day("ts_utc").alias("day_utc"), "temperature_2m", "since", "until"))
    day = ["station_id", "day_utc"]
    changes = standing.select(*day, F.col("since").alias("low")).distinct()
    stretches = changes.withColumn("high", F.coalesce(
        F.lead("low").over(Window.partitionBy(*day).orderBy("low")), F.lit(len(runs))))
    means = (stretches.join(standing, day)
             .filter((F.col("since") <= F.col("low")) & (F.col("low") < F.col("until")))
             .groupBy(*day, "low", "high").agg(F.avg("temperature_2m").alias("avg_temp_2m")))
    return means.select(
        F.explode(F.slice(times, F.col("low") + 1, F.col("high") - F.col("low"))).alias("run_time"),
        *day, "avg_temp_2m").withColumn("run_time", F.col("run_time").cast("timestamp"))


def settled_days(raw: DataFrame, starts: DataFrame) -> DataFrame:
    """Per station and UTC day its mean temperature and the forecast of it.

    ``settled`` tells whether all its hours were loaded after the day had ended.
    ``service`` is the mean of what loads begun before the day said about it.
    """
    rows = raw.join(broadcast_if_small(starts), "load_id", "left").withColumn(
        "day_utc", utc_day("ts_utc"))
    early = F.col("begun") < F.col("day_utc")
    version = F.struct("load_id", "row_id")
    value = F.struct("temperature_2m", "begun")
    hours = rows.groupBy("station_id", "day_utc", "ts_utc").agg(
        F.max_by(value, version).alias("latest"),
        F.max_by("temperature_2m", F.when(early, version)).alias("forecast"))
    ended = F.col("latest.begun") >= F.col("day_utc") + F.make_dt_interval(F.lit(1))
    return hours.groupBy("station_id", "day_utc").agg(
        F.avg("latest.temperature_2m").alias("avg_temp_2m"), F.avg("forecast").alias("service"),
        F.bool_and(F.coalesce(ended, F.lit(False))).alias("settled"))


def load_versions(raw: DataFrame) -> DataFrame:
    """What each load said about each station-hour: its row with the highest ``row_id``."""
    newest = staging.latest_per_key(raw, ("station_id", "load_id"))
    return staging.cast_hourly(newest, carry=("load_id",)).withColumn("loads", F.lit(1).cast("bigint"))


def value_stretches(versions: DataFrame) -> DataFrame:
    """Successive ``versions`` of a station-hour with equal values, joined to one row.

    ``from_load_id`` is the stretch's first load and ``to_load_id`` that of the next one,
    null while it is current.  A stretch may itself stand for earlier ``loads``, so stored
    ones can be continued.  Two nulls are equal, and so are two NaNs.
    """
    hour = ["station_id", "ts_utc"]
    by_load = Window.partitionBy(*hour).orderBy("load_id")
    values = F.struct(*staging.VALUE_COLUMNS)
    begins = F.when(values.eqNullSafe(F.lag(values).over(by_load)), 0).otherwise(1)
    return (versions.withColumn("begins", begins)
            .withColumn("stretch", F.sum("begins").over(by_load))
            .groupBy(*hour, "stretch")
            .agg(F.min("load_id").alias("from_load_id"), F.sum("loads").alias("loads"),
                 *[F.first(c).alias(c) for c in staging.VALUE_COLUMNS])
            .withColumn("to_load_id", F.lead("from_load_id").over(
                Window.partitionBy(*hour).orderBy("from_load_id"))))
