"""Finding past hours that the raw log lacks or only holds forecasts of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.sizing import broadcast_if_small


def settled_hours(raw: DataFrame, starts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per station and date, how many whole hours were measured and not forecast.

    An hour is settled by a temperature from a load that began at that hour or later.
    """
    low, high = (F.lit(str(d)).cast("timestamp_ntz") for d in (first, last + dt.timedelta(days=1)))
    whole = (F.minute("ts_utc") == 0) & (F.extract(F.lit("SECOND"), F.col("ts_utc")) == 0)
    return (raw.filter((F.col("ts_utc") >= low) & (F.col("ts_utc") < high) & whole
                       & F.col("temperature_2m").isNotNull())
            .join(broadcast_if_small(starts), "load_id").filter(F.col("begun") >= F.col("ts_utc"))
            .select("station_id", "ts_utc").distinct()
            .groupBy("station_id", F.to_date("ts_utc").alias("day"))
            .agg(F.count("*").alias("settled")))


def open_ranges(stations: DataFrame, settled: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per active station and longest run of dates with unsettled hours.

    Dates count from the day after the station was created.
    """
    start = F.greatest(F.lit(first), F.date_add(F.to_date("created_at"), 1))
    days = (stations.filter("active").withColumn("start", start).filter(F.col("start") <= F.lit(last))
            .select("station_id", "latitude", "longitude",
                    F.explode(F.sequence("start", F.lit(last))).alias("day")))
    hours = F.lit(24) - F.coalesce("settled", F.lit(0))
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (days.join(settled, ["station_id", "day"], "left").withColumn("hours", hours)
            .filter("hours > 0").withColumn("run", F.date_sub("day", place))
            .groupBy("station_id", "run")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
                 F.sum("hours").alias("open_hours"), F.first("latitude").alias("latitude"),
                 F.first("longitude").alias("longitude")).drop("run"))
