"""The platform run day after day, and the model shared by all stations."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.operators import shared_model as sm
from cumulus.plans import cycle, forecast
from cumulus.plans.shared_model import train_shared_model
from cumulus.sources.tables import TableStore, read_table
from tests.oracle import scale_dir


def test_each_day_trains_once_on_what_its_refresh_left(spark, sf001, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    for name in ("raw_hourly", "staged_hourly"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    payloads = read_table(spark, sf001, "payloads").withColumn("day", F.to_date("received_at"))
    days = sorted(r.day for r in payloads.select("day").distinct().collect())[-2:]

    def arrive(day):
        payloads.filter(F.col("day") == day).drop("day").write.mode("append").parquet(
            f"{tmp_path}/payloads.parquet")
        return sorted(cycle.refresh_and_forecast_cycle(spark, str(tmp_path), store).collect())

    first, both = arrive(days[0]), arrive(days[1])
    assert {r.run_day for r in first} == {days[0]} and {r.run_day for r in both} == set(days)
    assert [r for r in both if r.run_day == days[0]] == first
    newest = sorted(tuple(r)[1:] for r in both if r.run_day == days[1])
    assert newest == sorted(map(tuple, store.read("forecast").collect()))
    assert newest == sorted(map(tuple, forecast.train_and_forecast_gated(
        spark, str(tmp_path), store).collect()))

    runs, loads = store.read("run_history").count(), store.read("raw_hourly").count()
    for _ in range(2):                          # left running: the second time nothing is new
        cycle.keep_cycling(spark, str(tmp_path), store, continuous=False)
        live = store.read(cycle.FORECASTS).filter(~F.col("run_day").isin(days))
        assert live.select("run_day").distinct().count() == 1
        assert store.read("raw_hourly").count() == loads
        runs, before = store.read("run_history").count(), runs
    assert runs == before


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_shared_model_beats_the_recent_average(spark, data_root, tmp_path, scale):
    data_dir = scale_dir(data_root, scale)
    store = TableStore(spark, f"{tmp_path}/tables")
    scored = train_shared_model(spark, data_dir, store)
    assert scored.filter("predicted IS NULL").isEmpty()
    recent = Window.partitionBy("station_id").orderBy("day_utc").rowsBetween(-3, -1)
    days = forecast.daily_series(spark, data_dir).withColumn("recent", F.avg("avg_temp_2m").over(recent))
    ours, theirs, n = scored.join(days.filter("pos >= 3"), ["station_id", "day_utc"]).agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))),
        F.avg(F.abs(F.col("actual") - F.col("recent"))), F.count("*")).first()
    assert n < 30 or ours < theirs
    steps = store.read("shared_forecast").groupBy("station_id").count().collect()
    assert steps and all(r["count"] == 7 for r in steps)


def test_held_out_values_change_only_later_predictions(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(s, start + dt.timedelta(days=d), float(s + d % 4)) for s in (1, 2) for d in range(12)]
    series = spark.createDataFrame(rows, "station_id long, day_utc timestamp_ntz, avg_temp_2m double")
    model = sm.fit(sm.with_features(series).filter(F.col("day_utc") < start + dt.timedelta(days=8)))
    changed = series.withColumn("avg_temp_2m", F.when(
        F.col("day_utc") == start + dt.timedelta(days=9), 50.0).otherwise(F.col("avg_temp_2m")))
    one, other = ({(r.station_id, r.day_utc.day): r.predicted for r in sm.predict(
        model, sm.with_features(s)).collect()} for s in (series, changed))
    assert {day for key, value in one.items() for day in [key[1]] if other[key] != value} == {11, 12}
