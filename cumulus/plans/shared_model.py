"""Training one model over all stations, and proving it on later days."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import forecast as fc
from cumulus.operators import shared_model
from cumulus.plans.daily import staged_daily
from cumulus.sources import run_log
from cumulus.sources.tables import TableStore

HELD_OUT = 0.2


def train_shared_model(spark: SparkSession, data_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """Predictions of one model for the latest fifth of all days, which it never saw.

    Stores the model, its error on these days in the run history, and a seven-day forecast
    of every station with a usable day.
    """
    store = store or TableStore.for_job(spark, "train_shared_model")
    series = fc.daily_series(fc.series_frame(staged_daily(spark, data_dir, store)))
    days = store.stage(shared_model.with_features(series), "shared_days")
    dates = sorted(r[0] for r in days.select("day_utc").distinct().collect())
    held_out = dates[len(dates) - math.ceil(HELD_OUT * len(dates)):]
    later = F.col("day_utc").isin(held_out)
    model = shared_model.fit(days.filter(~later))
    scored = store.replace(shared_model.predict(model, days.filter(later)).select(
        "station_id", "day_utc", F.col("avg_temp_2m").alias("actual"), "predicted"), "shared_scores")
    store.replace(spark.createDataFrame([model], "weights array<double>, intercept double, start double"),
                  "shared_model")
    mae = F.avg(F.abs(F.col("actual") - F.col("predicted")))
    run_log.log_runs(store, scored.agg(mae.alias("num_value")).select(
        F.lit(run_log.new_run_id()).alias("run_id"), F.lit(None).cast("bigint").alias("station_id"),
        F.lit("metric").alias("kind"), F.lit("shared_mae").alias("name"),
        F.lit(None).cast("string").alias("text_value"), "num_value"))
    store.replace(shared_model.forecast(model, days), "shared_forecast")
    return scored
