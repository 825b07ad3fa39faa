"""The daily training job and its parts, per station.

Jobs that write take a ``store``.  In one that the hourly job refreshes they train
on its daily table, so new data reaches the next model and forecast; without one
they roll up the given staged table.  Everything else follows from one windowed
pass over those days (:func:`cumulus.operators.forecast.series_frame`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import forecast as fc
from cumulus.operators import reports
from cumulus.plans.common import log, record_checks
from cumulus.plans.daily import DAILY_ROLLUP_SQL, staged_daily
from cumulus.schemas import FORECAST, MODEL
from cumulus.sources import run_log
from cumulus.sources.tables import TableStore

MODEL_ORDER = [f.name for f in MODEL.fields]
FORECAST_ORDER = [f.name for f in FORECAST.fields]

# Every step from staged hours to gated models, for queries to build on.
MODELS_SQL = f"""
daily AS ({DAILY_ROLLUP_SQL}),
s AS (
    SELECT station_id, day_utc, avg_temp_2m,
           row_number() OVER (PARTITION BY station_id ORDER BY day_utc) - 1 AS pos,
           count(*) OVER (PARTITION BY station_id) AS n,
           lead(avg_temp_2m) OVER (PARTITION BY station_id ORDER BY day_utc) AS y
    FROM daily WHERE avg_temp_2m IS NOT NULL),
p AS (
    SELECT station_id, pos AS x, y, n,
           pos >= (n - 1) - ceil(0.2::DOUBLE * (n - 1)) AS is_test
    FROM s WHERE y IS NOT NULL),
fit AS (
    SELECT station_id, regr_sxy(y, x) / (regr_sxx(y, x) + 1.0) AS coef,
           avg(y) - regr_sxy(y, x) / (regr_sxx(y, x) + 1.0) * avg(x) AS intercept,
           count(*) AS trained_points
    FROM p WHERE NOT is_test AND n >= 5 GROUP BY station_id),
mae AS (
    SELECT station_id, avg(abs(y - (coef * x + intercept))) AS mae, count(*) AS test_points
    FROM p JOIN fit USING (station_id) WHERE is_test GROUP BY station_id),
ext AS (
    SELECT station_id, count(avg_temp_2m) AS available_days,
           max(day_utc) FILTER (WHERE avg_temp_2m IS NOT NULL) AS last_day
    FROM daily GROUP BY station_id),
base AS (
    SELECT e.station_id, e.available_days,
           CASE WHEN e.available_days = 0 THEN 20.0::DOUBLE
                WHEN e.available_days <= 2 THEN
                    (SELECT arg_max(avg_temp_2m, pos) FROM s WHERE s.station_id = e.station_id)
                ELSE (SELECT avg(avg_temp_2m) FROM s
                      WHERE s.station_id = e.station_id AND pos >= s.n - 3) END AS baseline_temp
    FROM ext e),
models AS (
    SELECT b.station_id, b.available_days >= 5 AS trained,
           CASE WHEN b.available_days >= 5 THEN 'ridge_linear'
                ELSE 'naive_recent_average' END AS strategy,
           b.available_days, 5::BIGINT AS required_days,
           CASE WHEN b.available_days < 5 THEN b.baseline_temp END AS baseline_temp,
           CASE WHEN b.available_days >= 5 THEN mae.mae END AS mae,
           CASE WHEN b.available_days >= 5 THEN fit.trained_points ELSE 0 END AS trained_points,
           CASE WHEN b.available_days >= 5 THEN mae.test_points ELSE 0 END AS test_points,
           CASE WHEN b.available_days >= 5 THEN fit.coef ELSE 0.0 END AS coef,
           CASE WHEN b.available_days >= 5 THEN fit.intercept ELSE b.baseline_temp END
               AS intercept,
           1::BIGINT AS horizon_days
    FROM base b LEFT JOIN fit USING (station_id) LEFT JOIN mae USING (station_id)),
gate AS (
    SELECT station_id, mae,
           CASE WHEN NOT trained OR mae IS NULL THEN 'skipped'
                WHEN mae <= 3.0 THEN 'passed' ELSE 'failed' END AS status,
           CASE WHEN NOT trained OR mae IS NULL THEN true ELSE mae <= 3.0 END AS passed,
           CASE WHEN NOT trained OR mae IS NULL THEN 'WARN' ELSE 'ERROR' END AS severity
    FROM models)"""


def _forecast_sql(shift: int) -> str:
    return f"""
SELECT m.station_id, CAST(i AS INTEGER) AS step,
       e.last_day + i * INTERVAL 1 DAY AS forecast_day_utc,
       CASE WHEN m.trained THEN m.coef * (e.available_days + i - {shift}) + m.intercept
            ELSE m.baseline_temp END AS pred_avg_temp_2m
FROM models m JOIN ext e USING (station_id), range(1, 8) r(i)
WHERE e.available_days >= 1"""


DAILY_SERIES_SQL = f"WITH {MODELS_SQL} SELECT station_id, day_utc, pos, avg_temp_2m FROM s"
SERIES_EXTENT_SQL = f"WITH {MODELS_SQL} SELECT station_id, available_days, last_day FROM ext"
MAKE_SUPERVISED_SQL = f"WITH {MODELS_SQL} SELECT station_id, x, y FROM p"
CHRONOLOGICAL_SPLIT_SQL = f"WITH {MODELS_SQL} SELECT station_id, x, y, is_test FROM p"
RECENT_BASELINE_SQL = f"""WITH {MODELS_SQL}
SELECT station_id, available_days, baseline_temp FROM base"""
FIT_RIDGE_SQL = f"WITH {MODELS_SQL} SELECT station_id, coef, intercept, trained_points FROM fit"
HOLDOUT_MAE_SQL = f"WITH {MODELS_SQL} SELECT station_id, mae, test_points FROM mae"
TRAIN_FORECAST_MODELS_SQL = f"WITH {MODELS_SQL} SELECT * FROM models"
MAE_GATE_SQL = f"WITH {MODELS_SQL} SELECT * FROM gate"
FORECAST_NEXT_7D_SQL = f"WITH {MODELS_SQL} {_forecast_sql(1)}"
FORECAST_ALIGNED_SQL = f"WITH {MODELS_SQL} {_forecast_sql(2)}"
FORECAST_REPORT_SQL = f"""WITH {MODELS_SQL}, f AS ({_forecast_sql(1)})
SELECT station_id, forecast_day_utc, pred_avg_temp_2m FROM f
ORDER BY station_id, forecast_day_utc"""
TRAIN_AND_FORECAST_GATED_SQL = f"""WITH {MODELS_SQL}, f AS ({_forecast_sql(1)})
SELECT f.*, g.status AS gate_status FROM f JOIN gate g USING (station_id) WHERE g.passed"""

# Brute force: refit at every origin on the first k usable values.
ROLLING_ORIGIN_BACKTEST_SQL = f"""WITH {MODELS_SQL},
o AS (
    SELECT station_id, pos AS k, avg_temp_2m AS actual,
           (pos - 1) - ceil(0.2::DOUBLE * (pos - 1)) AS t
    FROM s WHERE pos >= 5),
ofit AS (
    SELECT o.station_id, o.k, o.actual,
           regr_sxy(p.y, p.x) / (regr_sxx(p.y, p.x) + 1.0) AS coef,
           avg(p.y) - regr_sxy(p.y, p.x) / (regr_sxx(p.y, p.x) + 1.0) * avg(p.x) AS intercept
    FROM o JOIN p ON p.station_id = o.station_id AND p.x < o.t
    GROUP BY o.station_id, o.k, o.actual),
err AS (SELECT station_id, k, abs(actual - (coef * k + intercept)) AS e FROM ofit)
SELECT station_id, count(*) AS origins, avg(e) AS mae, arg_max(e, k) AS last_error
FROM err GROUP BY station_id"""

# Brute force: refit at every origin, forecast seven positions, score by lead.
FORECAST_ERROR_BY_LEAD_SQL = f"""WITH {MODELS_SQL},
o AS (
    SELECT station_id, pos AS k, (pos - 1) - ceil(0.2::DOUBLE * (pos - 1)) AS t
    FROM s WHERE pos >= 5),
ofit AS (
    SELECT o.station_id, o.k,
           regr_sxy(p.y, p.x) / (regr_sxx(p.y, p.x) + 1.0) AS coef,
           avg(p.y) - regr_sxy(p.y, p.x) / (regr_sxx(p.y, p.x) + 1.0) * avg(p.x) AS intercept
    FROM o JOIN p ON p.station_id = o.station_id AND p.x < o.t
    GROUP BY o.station_id, o.k),
err AS (
    SELECT f.station_id, CAST(l.lead AS INTEGER) AS lead,
           abs(s.avg_temp_2m - (f.coef * (f.k + l.lead - 1) + f.intercept)) AS e
    FROM ofit f, range(1, 8) l(lead)
    JOIN s ON s.station_id = f.station_id AND s.pos = f.k + l.lead - 1)
SELECT station_id, lead, count(*) AS origins, avg(e) AS mae, max(e) AS max_error
FROM err GROUP BY station_id, lead"""


def _frame(spark: SparkSession, data_dir: str, store: TableStore | None = None,
           stored: bool = True) -> DataFrame:
    """The annotated daily series; stored once for jobs that branch from it.

    Model, baseline, extent, error and forecast branches all start from it;
    without storing it each branch would scan and aggregate the hourly table
    again, since their pruned plans differ and cannot share an exchange.
    Single-branch jobs pass ``stored=False``.
    """
    frame = fc.series_frame(staged_daily(spark, data_dir, store))
    if not stored:
        return frame
    store = store or TableStore.for_job(spark, "series")
    return store.stage(frame, "series")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's usable daily means in day order with positions."""
    return fc.daily_series(_frame(spark, data_dir, stored=False))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable day count and last usable day per station."""
    return fc.series_extent(_frame(spark, data_dir, stored=False))


def make_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day training pairs by position."""
    return fc.make_supervised(_frame(spark, data_dir, stored=False))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs split into earlier training and later test rows."""
    return fc.chronological_split(_frame(spark, data_dir, stored=False))


def recent_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback temperature per station from its most recent usable days."""
    return fc.recent_baseline(_frame(spark, data_dir, stored=False))


def _eligible(frame: DataFrame, required_days: int = 5) -> DataFrame:
    return frame.filter(F.col("n") >= required_days)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge trend per station with enough history, on its training pairs."""
    frame = _eligible(_frame(spark, data_dir, stored=False))
    train = frame.filter("is_train").select("station_id", F.col("pos").alias("x"), "y")
    return fc.fit_ridge(train)


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out mean absolute error of each station's ridge trend."""
    frame = _eligible(_frame(spark, data_dir))
    pairs = frame.select("station_id", F.col("pos").alias("x"), "y", "is_train", "is_test")
    fits = fc.fit_ridge(pairs.filter("is_train"))
    return fc.holdout_mae(pairs.filter("is_test"), fits)


def _models(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return fc.train_models(_frame(spark, data_dir, store))


def train_forecast_models(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """One next-day trend model per station, with the recent-average fallback.

    Writes the model table, appends one run-history entry per station and
    runs the MAE gate on the stored models (results stored beside them).
    """
    store = store or TableStore.for_job(spark, "train_forecast_models")
    models = store.replace(_models(spark, data_dir, store), "models")
    run_log.log_runs(store, run_log.model_run_rows(models, run_log.new_run_id()))
    gate = fc.mae_gate(models).withColumn("check_name", F.lit("mae_gate"))
    record_checks(store, "mae_gate", gate)
    return models.select(*MODEL_ORDER)


def mae_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's model gated on held-out error; untrained ones skip."""
    return fc.mae_gate(_models(spark, data_dir))


def _forecast(spark: SparkSession, data_dir: str, aligned: bool,
              store: TableStore | None = None) -> DataFrame:
    frame = _frame(spark, data_dir, store)
    models = fc.train_models(frame)
    return fc.forecast(models, fc.series_extent(frame), aligned=aligned)


def forecast_next_7d(spark: SparkSession, data_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """Seven daily means after each station's last usable day.

    Replaces the forecast table and records its row count per station in
    the run history.
    """
    store = store or TableStore.for_job(spark, "forecast_next_7d")
    out = _forecast(spark, data_dir, aligned=False, store=store)
    stored = store.replace(out, "forecast")
    run_log.log_runs(store, run_log.forecast_run_rows(stored, run_log.new_run_id()))
    return stored.select(*FORECAST_ORDER)


def forecast_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-day forecast with positions aligned to the training pairs."""
    return _forecast(spark, data_dir, aligned=True)


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard forecast: each station's predictions in day order."""
    return reports.forecast_report(_forecast(spark, data_dir, aligned=False))


def log_model_runs(spark: SparkSession, data_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """Each station's training parameters and metrics as run-history rows,
    appended to the run-history table and returned from it."""
    store = store or TableStore.for_job(spark, "log_model_runs")
    rows = run_log.model_run_rows(_models(spark, data_dir, store), run_log.new_run_id())
    if not run_log.log_runs(store, rows):
        return rows
    return store.read("run_history").select(*run_log.RUN_LOG_COLUMNS)


def train_and_forecast_gated(spark: SparkSession, data_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """The daily training job: train, gate on MAE, forecast passing stations.

    Writes the model table and run history, then replaces the forecast
    table with the rows of stations whose gate passed; a failing station
    gets no forecast from this run.
    """
    store = store or TableStore.for_job(spark, "train_and_forecast_gated")
    frame = _frame(spark, data_dir, store)
    models = store.replace(fc.train_models(frame), "models")
    run_id = run_log.new_run_id()
    run_log.log_runs(store, run_log.model_run_rows(models, run_id))
    gate = store.replace(fc.mae_gate(models), "mae_gate")
    failed = gate.filter(~F.col("passed")).count()
    if failed:
        log.warning("train_and_forecast_gated: %d stations failed the MAE gate", failed)
    passing = gate.filter("passed").select("station_id", F.col("status").alias("gate_status"))
    extent = models.select("station_id", "available_days", "last_day")
    rows = fc.forecast(models.join(passing, "station_id", "left_semi"), extent)
    rows = rows.join(passing, "station_id")
    stored = store.replace(rows.select(*FORECAST_ORDER, "gate_status"), "forecast")
    run_log.log_runs(store, run_log.forecast_run_rows(stored, run_id))
    return stored


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward error of the seven-day forecast per station and lead day."""
    return fc.error_by_lead(_frame(spark, data_dir)).select(
        "station_id", F.col("lead").cast("int").alias("lead"), "origins", "mae", "max_error")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward backtest of the trend model at every origin."""
    return fc.rolling_origin_backtest(_frame(spark, data_dir))
