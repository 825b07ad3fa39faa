"""Hourly readings rolled up to UTC days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("station_id",)


def utc_day(ts: Column | str) -> Column:
    """Midnight of the UTC day of a ``timestamp_ntz``, still ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def daily_rollup(hourly: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per series and UTC day with at least one hourly row.

    Mean, minimum and maximum temperature, mean wind and total
    precipitation over non-null values; a day whose values are all null
    gets null.  Partial days count and gaps are not filled.  The aggregate
    is combined map-side before the shuffle, so a hot station costs one
    partial row per day and task, not one row per reading.
    """
    return (hourly.groupBy(*keys, utc_day("ts_utc").alias("day_utc"))
            .agg(F.avg("temperature_2m").alias("avg_temp_2m"),
                 F.min("temperature_2m").alias("min_temp_2m"),
                 F.max("temperature_2m").alias("max_temp_2m"),
                 F.avg("wind_speed_10m").alias("avg_wind_10m"),
                 F.sum("precipitation").alias("total_precipitation")))


def daily_rollup_for_days(hourly: DataFrame, days: DataFrame,
                          keys: Sequence[str] = KEYS) -> DataFrame:
    """The rollup restricted to the UTC days listed in ``days`` (``day_utc``).

    Used to refresh only the days a load touched.
    """
    touched = hourly.join(days.select("day_utc").distinct(),
                          utc_day("ts_utc") == F.col("day_utc"), "left_semi")
    return daily_rollup(touched, keys)
