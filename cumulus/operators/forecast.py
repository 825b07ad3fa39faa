"""Per-station trend models computed by aggregates.

Each station's usable days (non-null daily mean) are numbered 0..n-1 in
day order; calendar gaps are not counted.  Training pairs are
``x = position`` and ``y = the mean horizon positions later``; the last
``ceil(test_size * m)`` of a station's ``m`` pairs are held out.  The model
is a one-feature ridge with an unpenalised intercept, fitted in closed
form from per-station sums:

    coef = Sxy / (Sxx + alpha),   intercept = mean(y) - coef * mean(x)

with centred sums over the training pairs.  Stations with too little
history fall back to a recent average.

All windows partition by station at daily grain: one station's window is
bounded by its number of days, not by its number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("station_id",)
FALLBACK_TEMP = 20.0


def _n_test(m: Column, test_size: float) -> Column:
    """Held-out pair count: ``ceil(test_size * m)`` in double arithmetic."""
    return F.ceil(F.lit(float(test_size)) * m.cast("double")).cast("bigint")


def series_frame(daily: DataFrame, keys: Sequence[str] = KEYS, horizon: int = 1,
                 test_size: float = 0.2) -> DataFrame:
    """Every daily row annotated for modelling.

    Adds ``usable`` (mean not null), ``pos`` (position among usable days,
    null otherwise), ``y`` (the usable mean ``horizon`` positions later),
    ``n`` (usable days of the station), ``m`` (pairs), ``n_test`` and
    ``is_train`` / ``is_test`` for rows that start a pair.
    """
    usable = F.col("avg_temp_2m").isNotNull()
    w = Window.partitionBy(*keys).orderBy((~usable).cast("int"), F.col("day_utc"))
    whole = Window.partitionBy(*keys)
    df = (daily.withColumn("usable", usable)
          .withColumn("_rn", F.row_number().over(w) - 1)
          .withColumn("n", F.count("avg_temp_2m").over(whole))
          .withColumn("_lead", F.lead("avg_temp_2m", horizon).over(w)))
    pos = F.when(F.col("usable"), F.col("_rn"))
    pairs = F.greatest(F.col("n") - horizon, F.lit(0))
    df = (df.withColumn("pos", pos.cast("bigint"))
          .withColumn("y", F.when(F.col("usable") & (F.col("_rn") < F.col("n") - horizon),
                                  F.col("_lead")))
          .withColumn("m", pairs.cast("bigint"))
          .withColumn("n_test", _n_test(F.col("m"), test_size)))
    has_pair = F.col("y").isNotNull()
    first_test = F.col("m") - F.col("n_test")
    return (df.withColumn("is_train", has_pair & (F.col("pos") < first_test))
            .withColumn("is_test", has_pair & (F.col("pos") >= first_test))
            .drop("_rn", "_lead"))


def daily_series(frame: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Usable days with their positions."""
    return frame.filter("usable").select(*keys, "day_utc", "pos", "avg_temp_2m")


def series_extent(frame: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Usable day count and last usable day per series (null if none)."""
    return frame.groupBy(*keys).agg(
        F.count_if("usable").cast("bigint").alias("available_days"),
        F.max(F.when(F.col("usable"), F.col("day_utc"))).alias("last_day"))


def make_supervised(frame: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Next-day pairs ``(x, y)`` by position."""
    return frame.filter(F.col("y").isNotNull()).select(*keys, F.col("pos").alias("x"), "y")


def chronological_split(frame: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Pairs flagged ``is_test`` for the last ``ceil(0.2 m)`` of each series."""
    return frame.filter(F.col("y").isNotNull()).select(
        *keys, F.col("pos").alias("x"), "y", "is_test")


def recent_baseline(frame: DataFrame, keys: Sequence[str] = KEYS,
                    fallback: float = FALLBACK_TEMP) -> DataFrame:
    """Fallback temperature: the mean of the last three usable values, the
    last value with one or two, ``fallback`` with none."""
    n = F.count_if("usable")
    last = F.max_by("avg_temp_2m", F.when(F.col("usable"), F.col("pos")))
    last3 = F.avg(F.when(F.col("usable") & (F.col("pos") >= F.col("n") - 3),
                         F.col("avg_temp_2m")))
    return frame.groupBy(*keys).agg(
        n.cast("bigint").alias("available_days"),
        F.when(n == 0, F.lit(fallback)).when(n <= 2, last).otherwise(last3)
        .alias("baseline_temp"))


def fit_ridge(pairs: DataFrame, keys: Sequence[str] = KEYS, alpha: float = 1.0) -> DataFrame:
    """Closed-form one-feature ridge per series over the given pairs."""
    stats = pairs.groupBy(*keys).agg(
        F.regr_sxy("y", "x").alias("_sxy"), F.regr_sxx("y", "x").alias("_sxx"),
        F.avg("x").alias("_xbar"), F.avg("y").alias("_ybar"),
        F.count("*").alias("trained_points"))
    coef = F.col("_sxy") / (F.col("_sxx") + F.lit(float(alpha)))
    return stats.select(*keys, coef.alias("coef"),
                        (F.col("_ybar") - coef * F.col("_xbar")).alias("intercept"),
                        "trained_points")


def holdout_mae(test: DataFrame, fits: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean absolute error of each fit on its held-out pairs."""
    err = F.abs(F.col("y") - (F.col("coef") * F.col("x") + F.col("intercept")))
    return (test.join(fits, list(keys))
            .groupBy(*keys).agg(F.avg(err).alias("mae"),
                                F.count("*").alias("test_points")))


def train_models(frame: DataFrame, keys: Sequence[str] = KEYS, required_days: int = 5,
                 alpha: float = 1.0, horizon: int = 1) -> DataFrame:
    """One model row per series with any daily row.

    With at least ``required_days`` usable days: ``ridge_linear`` fitted on
    the training pairs and scored on the held-out pairs (no refit).
    Otherwise ``naive_recent_average``: coefficient 0, intercept and
    ``baseline_temp`` the recent baseline, no error, zero point counts.
    ``last_day`` (the last usable day) is carried for forecasting.
    """
    if required_days < 3:
        raise ValueError("required_days must be at least 3 so the training split is not empty")
    base = recent_baseline(frame, keys)
    extent = series_extent(frame, keys).drop("available_days")
    ok = frame.filter(F.col("n") >= required_days)
    fits = fit_ridge(ok.filter("is_train").select(*keys, F.col("pos").alias("x"), "y"),
                     keys, alpha)
    mae = holdout_mae(ok.filter("is_test").select(*keys, F.col("pos").alias("x"), "y"),
                      fits, keys)
    models = (base.join(extent, list(keys)).join(fits, list(keys), "left")
              .join(mae, list(keys), "left"))
    trained = F.col("available_days") >= required_days
    return models.select(
        *keys,
        trained.alias("trained"),
        F.when(trained, "ridge_linear").otherwise("naive_recent_average").alias("strategy"),
        "available_days",
        F.lit(required_days).cast("bigint").alias("required_days"),
        F.when(~trained, F.col("baseline_temp")).alias("baseline_temp"),
        F.when(trained, F.col("mae")).alias("mae"),
        F.when(trained, F.col("trained_points")).otherwise(0).cast("bigint")
        .alias("trained_points"),
        F.when(trained, F.col("test_points")).otherwise(0).cast("bigint").alias("test_points"),
        F.when(trained, F.col("coef")).otherwise(0.0).alias("coef"),
        F.when(trained, F.col("intercept")).otherwise(F.col("baseline_temp"))
        .alias("intercept"),
        F.lit(horizon).cast("bigint").alias("horizon_days"),
        "last_day",
    )


def forecast(models: DataFrame, extent: DataFrame, keys: Sequence[str] = KEYS,
             steps: int = 7, aligned: bool = False) -> DataFrame:
    """``steps`` daily predictions after each series' last usable day.

    Trained models predict ``coef * x + intercept`` with ``x = n + i - 1``
    for step ``i`` (one position beyond the last training target), or
    ``x = n + i - 2`` when ``aligned``; untrained models repeat their
    baseline.  Series with no usable day get no rows.
    """
    shift = 2 if aligned else 1
    m = models.select(*keys, "trained", "coef", "intercept", "baseline_temp")
    e = extent.filter(F.col("available_days") >= 1)
    step = F.col("step")
    x = (F.col("available_days") + step - shift).cast("double")
    pred = F.when(F.col("trained"), F.col("coef") * x + F.col("intercept")) \
        .otherwise(F.col("baseline_temp"))
    return (e.join(m, list(keys))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
            .select(*keys, step.cast("int").alias("step"),
                    (F.col("last_day") + F.make_dt_interval(step)).cast("timestamp_ntz")
                    .alias("forecast_day_utc"),
                    pred.alias("pred_avg_temp_2m")))


def mae_gate(models: DataFrame, keys: Sequence[str] = KEYS, threshold: float = 3.0) -> DataFrame:
    """Untrained or unscored models pass as ``skipped`` (WARN); trained ones
    pass when ``mae <= threshold`` (ERROR)."""
    skipped = ~F.col("trained") | F.col("mae").isNull()
    ok = F.col("mae") <= F.lit(float(threshold))
    return models.select(
        *keys, "mae",
        F.when(skipped, "skipped").when(ok, "passed").otherwise("failed").alias("status"),
        F.when(skipped, True).otherwise(ok).alias("passed"),
        F.when(skipped, "WARN").otherwise("ERROR").alias("severity"))


def _origin_fits(frame: DataFrame, keys: Sequence[str], first_origin: int, alpha: float,
                 test_size: float) -> DataFrame:
    """The model :func:`train_models` would fit on the first ``k`` usable
    values, for every origin ``k >= first_origin``: ``k, coef, intercept``.

    Prefix sums of the pairs give every origin's training sums; the origin
    rows meet their prefix row through an equi-join on (series, position), so
    the work is linear in the history instead of refitting at every origin.
    """
    usable = frame.filter("usable").select(*keys, "pos", "y")
    w = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    prefix = (usable.filter(F.col("y").isNotNull())
              .select(*keys, F.col("pos").alias("_x"),
                      F.sum("y").over(w).alias("_sy"),
                      F.sum(F.col("pos") * F.col("y")).over(w).alias("_sxy")))
    m = (F.col("pos") - 1).cast("bigint")
    t = m - _n_test(m, test_size)
    origins = (usable.filter(F.col("pos") >= first_origin)
               .select(*keys, F.col("pos").alias("k"), (t - 1).alias("_x")))
    joined = origins.join(prefix, [*keys, "_x"])
    tt = (F.col("_x") + 1).cast("double")
    xbar = (tt - 1) / 2
    ybar = F.col("_sy") / tt
    sxx = tt * (tt * tt - 1) / 12
    sxy = F.col("_sxy") - xbar * F.col("_sy")
    coef = sxy / (sxx + F.lit(float(alpha)))
    return joined.select(*keys, "k", coef.alias("coef"), (ybar - coef * xbar).alias("intercept"))


def rolling_origin_backtest(frame: DataFrame, keys: Sequence[str] = KEYS,
                            first_origin: int = 5, alpha: float = 1.0,
                            test_size: float = 0.2) -> DataFrame:
    """Walk-forward error of the trend model.

    For each origin ``k >= first_origin`` the model is trained as
    :func:`train_models` would on the first ``k`` usable values and predicts
    position ``k`` with its first forecast step (``x = k``).
    """
    fits = _origin_fits(frame, keys, first_origin, alpha, test_size)
    actual = frame.filter("usable").select(*keys, F.col("pos").alias("k"),
                                           F.col("avg_temp_2m").alias("actual"))
    pred = F.col("coef") * F.col("k") + F.col("intercept")
    errors = fits.join(actual, [*keys, "k"]).select(
        *keys, "k", F.abs(F.col("actual") - pred).alias("err"))
    return errors.groupBy(*keys).agg(
        F.count("*").cast("bigint").alias("origins"),
        F.avg("err").alias("mae"),
        F.max_by("err", "k").alias("last_error"))


def error_by_lead(frame: DataFrame, keys: Sequence[str] = KEYS, steps: int = 7,
                  first_origin: int = 5, alpha: float = 1.0,
                  test_size: float = 0.2) -> DataFrame:
    """Walk-forward forecast error per lead day.

    At every origin ``k`` the model fitted on the first ``k`` usable values
    forecasts positions ``k .. k + steps - 1`` as the seven-day forecast
    does (lead ``i`` uses ``x = k + i - 1``); each forecast is scored against
    the usable value that later arrived at that position.
    """
    fits = _origin_fits(frame, keys, first_origin, alpha, test_size)
    leads = fits.withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    leads = leads.withColumn("pos", F.col("k") + F.col("lead") - 1)
    actual = frame.filter("usable").select(*keys, "pos", F.col("avg_temp_2m").alias("actual"))
    pred = F.col("coef") * F.col("pos").cast("double") + F.col("intercept")
    errors = leads.join(actual, [*keys, "pos"]).select(
        *keys, "lead", F.abs(F.col("actual") - pred).alias("err"))
    return errors.groupBy(*keys, "lead").agg(
        F.count("*").cast("bigint").alias("origins"), F.avg("err").alias("mae"),
        F.max("err").alias("max_error"))


def benchmark(frame: DataFrame, service: DataFrame, keys: Sequence[str] = KEYS,
              first_origin: int = 5, alpha: float = 1.0, test_size: float = 0.2) -> DataFrame:
    """Mean absolute next-day errors of three forecasts over the same days.

    ``service`` holds the days to score, with another forecast of their mean in
    the column ``service``; days without one are left out.  The trend is that of
    :func:`rolling_origin_backtest`, the recent average that of three days.
    """
    before = Window.partitionBy(*keys).orderBy("pos").rowsBetween(-3, -1)
    days = frame.filter("usable").select(
        *keys, "day_utc", F.col("pos").alias("k"), F.col("avg_temp_2m").alias("actual"),
        F.avg("avg_temp_2m").over(before).alias("recent"))
    scored = (days.join(_origin_fits(frame, keys, first_origin, alpha, test_size), [*keys, "k"])
              .join(service.filter(F.col("service").isNotNull()), [*keys, "day_utc"])
              .withColumn("trend", F.col("coef") * F.col("k") + F.col("intercept")))
    return scored.groupBy(*keys).agg(F.count("*").alias("days"), *(
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_mae")
        for name in ("trend", "recent", "service")))
