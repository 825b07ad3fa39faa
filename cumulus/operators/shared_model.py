"""One next-day temperature model for all stations.

A day's mean is predicted from the station's usable days before it: their last value, the
means of the last three and seven, and the mean of all.  The model is linear in the
distances of these to the three-day mean, so what it learns holds at any climate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["last_value", "week", "overall"]
DAYS = 7
RIDGE = 0.01


class SharedModel(NamedTuple):
    weights: list[float]
    intercept: float
    start: float            # prediction for a station without earlier days


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


def _features(recent: Column, overall: Column) -> tuple[Column, list[Column]]:
    """The mean of the last three days and the features, from ``recent`` days, newest first."""
    base = _mean(F.slice(recent, 1, 3))
    return base, [F.get(recent, F.lit(0)) - base, _mean(recent) - base, overall - base]


def with_features(series: DataFrame) -> DataFrame:
    """Every usable day with ``base`` and the features of the days before it, null without any."""
    by_day = Window.partitionBy("station_id").orderBy("day_utc")
    recent = F.reverse(F.collect_list("avg_temp_2m").over(by_day.rowsBetween(-DAYS, -1)))
    overall = F.avg("avg_temp_2m").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    rows = (series.filter(~F.isnan("avg_temp_2m")).withColumn("recent", recent)
            .withColumn("overall_mean", overall))
    base, features = _features(F.when(F.size("recent") > 0, F.col("recent")), F.col("overall_mean"))
    return rows.select("station_id", "day_utc", "avg_temp_2m", base.alias("base"),
                       *[f.alias(name) for f, name in zip(features, FEATURES)])


def fit(days: DataFrame) -> SharedModel:
    """Learn from all stations' ``days`` together."""
    start = days.agg(F.avg("avg_temp_2m")).first()[0]
    rows = days.filter(F.col("base").isNotNull()).withColumn("change", F.col("avg_temp_2m") - F.col("base"))
    if rows.isEmpty():
        return SharedModel([0.0] * len(FEATURES), 0.0, 20.0 if start is None else start)
    model = LinearRegression(labelCol="change", regParam=RIDGE, solver="normal").fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return SharedModel([float(w) for w in model.coefficients], float(model.intercept), start)


def _predict(model: SharedModel, base: Column, features: list[Column]) -> Column:
    out = base + F.lit(model.intercept)
    for weight, feature in zip(model.weights, features):
        out = out + F.lit(weight) * feature
    return F.coalesce(out, F.lit(model.start))


def predict(model: SharedModel, days: DataFrame) -> DataFrame:
    """``days`` with the temperature predicted from those before each."""
    return days.withColumn("predicted", _predict(model, F.col("base"), [F.col(f) for f in FEATURES]))


def forecast(model: SharedModel, series: DataFrame, steps: int = 7) -> DataFrame:
    """The ``steps`` days after each station's last usable one, each built on those before."""
    newest = F.row_number().over(Window.partitionBy("station_id").orderBy(F.desc("day_utc")))
    last = (series.filter(~F.isnan("avg_temp_2m")).withColumn("place", newest).groupBy("station_id").agg(
        F.max("day_utc").alias("last_day"), F.avg("avg_temp_2m").alias("overall_mean"),
        F.array_sort(F.collect_list(F.when(F.col("place") <= DAYS, F.struct("place", "avg_temp_2m"))))
        .alias("recent")))

    def step(days: Column, _: Column) -> Column:
        base, features = _features(F.slice(days, 1, DAYS), F.col("overall_mean"))
        return F.concat(F.array(_predict(model, base, features)), days)

    days = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.col("recent.avg_temp_2m"), step)
    return (last.select("station_id", "last_day",
                        F.posexplode(F.reverse(F.slice(days, 1, steps))).alias("place", "pred_avg_temp_2m"))
            .select("station_id", (F.col("place") + 1).alias("step"),
                    (F.col("last_day") + F.make_dt_interval(F.col("place") + 1)).alias("forecast_day_utc"),
                    "pred_avg_temp_2m"))
