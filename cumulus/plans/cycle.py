"""The whole platform on one set of stored tables: refresh them, then train and forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans import ingest
from cumulus.plans.common import read_checked
from cumulus.plans.forecast import train_and_forecast_gated
from cumulus.schemas import FORECAST, ddl, with_fields
from cumulus.sources.raw_log import RawLog
from cumulus.sources.tables import TableStore

FORECASTS = "daily_forecasts"
CYCLE_FORECAST = with_fields(ddl("run_day DATE"), ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in FORECAST.fields) + ", gate_status STRING")


def run_cycle(payloads: DataFrame, day: dt.date, log: RawLog, store: TableStore) -> None:
    """Refresh the tables with ``payloads``, then train on them unless ``day`` has its run.

    Models, gate results, run history and forecasts of a training run appear together, so
    one that dies is run again and one that ended is not.
    """
    ingest.refresh_and_log(payloads, day, log, store)
    if str(day) in store.versions.tables().get(FORECASTS, {}):
        return
    with store.change():
        # The stored daily table was filled before, so no input folder is read.
        rows = train_and_forecast_gated(payloads.sparkSession, "", store)
        store.append(rows.select(F.lit(day).alias("run_day"), *CYCLE_FORECAST.names[1:]),
                     FORECASTS, part=str(day))


def refresh_and_forecast_cycle(spark: SparkSession, data_dir: str,
                               store: TableStore | None = None) -> DataFrame:
    """One cycle for each date that payloads arrived on, in order, and every cycle's forecasts.

    Each cycle goes on from the raw, staging and daily tables that the one before left.
    """
    store = store or TableStore.for_job(spark, "refresh_and_forecast_cycle")
    log = RawLog(read_checked(spark, data_dir, "raw_hourly"), store)
    ingest.fill_tables(spark, data_dir, store)
    payloads = read_checked(spark, data_dir, "payloads").withColumn("_day", F.to_date("received_at"))
    for (day,) in payloads.select("_day").distinct().orderBy("_day").collect():
        run_cycle(payloads.filter(F.col("_day") == day), day, log, store)
    if not store.exists(FORECASTS):
        return spark.createDataFrame([], CYCLE_FORECAST)
    return store.read(FORECASTS, CYCLE_FORECAST)


def keep_cycling(spark: SparkSession, data_dir: str, store: TableStore, continuous: bool = True,
                 interval: str = "1 hour"):
    """Leave the platform running: refresh every ``interval`` and train once a UTC day."""
    return ingest.keep_refreshing(spark, data_dir, store, continuous, interval, run=run_cycle)
