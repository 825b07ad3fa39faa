"""Jobs that look back over the load history: what was known when, and how well it forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import forecast as fc
from cumulus.operators import history
from cumulus.operators.backfills import load_starts
from cumulus.plans.forecast import MODELS_SQL
from cumulus.plans.staging import FULL_REFRESH_SQL
from cumulus.schemas import ddl
from cumulus.sources.dated import DatedTable
from cumulus.sources.tables import TableStore, read_table

TRAINING_RUNS = ddl("run_time TIMESTAMP, station_id BIGINT, strategy STRING, "
                    "available_days BIGINT, mae DOUBLE, coef DOUBLE, intercept DOUBLE, "
                    "status STRING, passed BOOLEAN")

READING_HISTORY = ddl("station_id BIGINT, ts_utc TIMESTAMP_NTZ, from_load_id BIGINT, "
                      "to_load_id BIGINT, loads BIGINT, latitude DOUBLE, longitude DOUBLE, "
                      "temperature_2m DOUBLE, relative_humidity_2m DOUBLE, precipitation DOUBLE, "
                      "wind_speed_10m DOUBLE")

_BEGUN_SQL = "SELECT load_id, min(event_time) AS begun FROM load_runs GROUP BY load_id"

# Brute force: stage all rows known at each run, and train every run and station
# as a series of its own.
TRAINING_RUN_HISTORY_SQL = f"""
WITH runs AS (
    SELECT unnest(generate_series(min(event_time)::DATE::TIMESTAMP, max(event_time)::DATE::TIMESTAMP,
                                  INTERVAL 1 DAY)) + INTERVAL 135 MINUTE AS run_time
    FROM load_runs),
staged_hourly AS (
    SELECT {{'run': run_time, 'station': station_id}} AS station_id, r.* EXCLUDE (station_id)
    FROM runs JOIN ({_BEGUN_SQL}) b ON b.begun::TIMESTAMP <= run_time
    JOIN raw_hourly r USING (load_id)
    QUALIFY row_number() OVER (PARTITION BY run_time, r.station_id, ts_utc
                               ORDER BY load_id DESC, row_id DESC) = 1),
{MODELS_SQL}
SELECT station_id.run AS run_time, station_id.station AS station_id, strategy, available_days,
       m.mae, coef, intercept, status, passed
FROM models m JOIN gate g USING (station_id)"""

FORECAST_BENCHMARK_SQL = f"""
WITH b AS (SELECT load_id, begun::TIMESTAMP AS begun FROM ({_BEGUN_SQL})),
versions AS (
    SELECT r.*, begun, date_trunc('day', ts_utc)::TIMESTAMP AS day_utc
    FROM raw_hourly r LEFT JOIN b USING (load_id)),
settled AS (
    SELECT station_id, day_utc, bool_and(coalesce(begun >= day_utc + INTERVAL 1 DAY, false)) AS ok
    FROM (SELECT * FROM versions QUALIFY row_number() OVER (
              PARTITION BY station_id, ts_utc ORDER BY load_id DESC, row_id DESC) = 1)
    GROUP BY ALL),
service AS (
    SELECT station_id, day_utc, avg(temperature_2m) AS service
    FROM (SELECT * FROM versions WHERE begun < day_utc QUALIFY row_number() OVER (
              PARTITION BY station_id, ts_utc ORDER BY load_id DESC, row_id DESC) = 1)
    GROUP BY ALL),
staged_hourly AS ({FULL_REFRESH_SQL}),
{MODELS_SQL},
o AS (
    SELECT station_id, day_utc, pos AS k, avg_temp_2m AS actual,
           (pos - 1) - ceil(0.2::DOUBLE * (pos - 1)) AS t,
           (SELECT avg(q.avg_temp_2m) FROM s q WHERE q.station_id = s.station_id
            AND q.pos BETWEEN s.pos - 3 AND s.pos - 1) AS recent
    FROM s WHERE pos >= 5),
f AS (
    SELECT o.station_id, o.day_utc, actual, recent,
           regr_sxy(p.y, p.x) / (regr_sxx(p.y, p.x) + 1.0) * (k - avg(p.x)) + avg(p.y) AS trend
    FROM o JOIN p ON p.station_id = o.station_id AND p.x < o.t
    GROUP BY o.station_id, o.day_utc, actual, recent, k),
scored AS (
    SELECT f.* , service FROM f JOIN settled USING (station_id, day_utc)
    JOIN service USING (station_id, day_utc) WHERE ok AND service IS NOT NULL)
SELECT a.station_id, count(actual) AS days, avg(abs(trend - actual)) AS trend_mae,
       avg(abs(recent - actual)) AS recent_mae, avg(abs(service - actual)) AS service_mae
FROM (SELECT DISTINCT station_id FROM raw_hourly) a LEFT JOIN scored USING (station_id)
GROUP BY a.station_id"""

READING_HISTORY_SQL = """
WITH v AS (
    SELECT station_id, ts_utc, load_id, {'latitude': latitude, 'longitude': longitude,
           'temperature_2m': temperature_2m,
           'relative_humidity_2m': relative_humidity_2m::DOUBLE, 'precipitation': precipitation,
           'wind_speed_10m': wind_speed_10m} AS reading
    FROM raw_hourly QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc, load_id
                                               ORDER BY row_id DESC) = 1),
begins AS (
    SELECT *, row_number() OVER w = 1 OR reading IS DISTINCT FROM lag(reading) OVER w AS is_new
    FROM v WINDOW w AS (PARTITION BY station_id, ts_utc ORDER BY load_id)),
stretches AS (
    SELECT *, count(*) FILTER (WHERE is_new) OVER (
        PARTITION BY station_id, ts_utc ORDER BY load_id) AS stretch FROM begins),
joined AS (
    SELECT station_id, ts_utc, min(load_id) AS from_load_id, count(*) AS loads,
           any_value(reading) AS reading
    FROM stretches GROUP BY station_id, ts_utc, stretch)
SELECT station_id, ts_utc, from_load_id,
       lead(from_load_id) OVER (PARTITION BY station_id, ts_utc ORDER BY from_load_id) AS to_load_id,
       loads, unnest(reading)
FROM joined"""


def reading_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every value that a station-hour ever had, with the loads between which it was current.

    Rows with ``from_load_id <= L`` and a ``to_load_id`` that is null or above L are the
    staging table as a full refresh after load L would build it.  Given the ``store`` of
    an earlier run, loads above the greatest one known extend its history: only their
    dates are rewritten, and only current values are compared.
    """
    store = store or TableStore.for_job(spark, "reading_history")
    table = DatedTable(store, "reading_history", READING_HISTORY, "ts_utc",
                       ("station_id", "from_load_id"))
    raw = read_table(spark, data_dir, "raw_hourly")
    with store.change():
        if not table.is_filled():
            table.fill(history.value_stretches(history.load_versions(raw)))
        else:
            known = store.read("reading_history_load").first()[0]
            new = store.stage(history.load_versions(raw.filter(F.col("load_id") > known)), "versions")
            current = (table.read(table.dates_of(new)).filter(F.col("to_load_id").isNull())
                       .join(new.select("station_id", "ts_utc").distinct(), ["station_id", "ts_utc"],
                             "left_semi").withColumnRenamed("from_load_id", "load_id"))
            table.upsert(store.stage(history.value_stretches(
                new.unionByName(current.select(*new.columns))), "stretches"))
        store.replace(raw.agg(F.coalesce(F.max("load_id"), F.lit(0))), "reading_history_load")
    return table.read()


def training_run_history(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """The daily training job replayed at 02:15 UTC on every date of the load history.

    Each run trains on what was loaded by then.  Given the ``store`` of an earlier
    replay, only later runs are added to its history.
    """
    store = store or TableStore.for_job(spark, "training_run_history")
    starts = load_starts(read_table(spark, data_dir, "load_runs"))
    runs = history.daily_runs(read_table(spark, data_dir, "load_runs"))
    if store.exists("training_runs"):
        last = store.read("training_runs", TRAINING_RUNS).agg(
            F.max("run_time").cast("timestamp_ntz")).first()[0]
        runs = [run for run in runs if last is None or run > last]
    if runs:
        known = history.known_days(read_table(spark, data_dir, "raw_hourly"), starts, runs,
                                   lambda df: store.stage(df, "standing_hours"))
        keys = ["run_time", "station_id"]
        models = store.stage(fc.train_models(
            store.stage(fc.series_frame(known, keys), "series"), keys), "models")
        gate = fc.mae_gate(models, keys).drop("mae", "severity")
        store.append(models.join(gate, keys).select(*TRAINING_RUNS.names), "training_runs")
    elif not store.exists("training_runs"):
        store.append(spark.createDataFrame([], TRAINING_RUNS), "training_runs")
    return store.read("training_runs", TRAINING_RUNS)


def forecast_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend forecast against a recent average and the weather service's own forecast."""
    store = TableStore.for_job(spark, "forecast_benchmark")
    raw = read_table(spark, data_dir, "raw_hourly")
    days = store.stage(history.settled_days(
        raw, load_starts(read_table(spark, data_dir, "load_runs"))), "settled_days")
    frame = store.stage(fc.series_frame(days), "series")
    scores = fc.benchmark(frame, days.filter("settled").select("station_id", "day_utc", "service"))
    return days.select("station_id").distinct().join(scores, "station_id", "left").select(
        "station_id", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "trend_mae",
        "recent_mae", "service_mae")
