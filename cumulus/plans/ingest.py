"""The hourly job: payloads to raw loads, raw to staging, staging to days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import quality
from cumulus.operators.rollup import daily_rollup
from cumulus.plans.common import read_checked, record_checks, utc_now
from cumulus.plans.staging import incremental_refresh_sql, refresh_staging
from cumulus.schemas import DAILY, ddl
from cumulus.sources import payloads as pl
from cumulus.sources.dated import daily_table, staged_table
from cumulus.sources.raw_log import RAW_COLUMNS, RawLog
from cumulus.sources.tables import TableStore, read_table
from cumulus.streaming.common import read_stream, run_available

REFRESH_RUNS = ddl("run_day DATE, finished_at TIMESTAMP_NTZ, new_fetches BIGINT, "
                   "appended_rows BIGINT, changed_hours BIGINT, staged_rows BIGINT, "
                   "daily_rows BIGINT")

PARSE_COLUMNS = ["fetch_id", "station_id", "usable", "reason", "n_times", "n_temperature",
                 "n_humidity", "n_precipitation", "n_wind"]
EXPLODE_COLUMNS = ["fetch_id", "pos", "station_id", "time_text", "ts_utc", "latitude",
                   "longitude", "temperature_2m", "relative_humidity_2m", "precipitation",
                   "wind_speed_10m"]
INGEST_COLUMNS = ["fetch_id", "pos", "row_id", "load_id", "station_id", "ts_utc", "latitude",
                  "longitude", "temperature_2m", "relative_humidity_2m", "precipitation",
                  "wind_speed_10m"]

_PARSED_SQL = """
WITH p AS (SELECT DISTINCT * FROM payloads),
v AS (
    SELECT *, body IS NOT NULL AND json_valid(body) AS valid FROM p),
t AS (
    SELECT *, CASE WHEN valid THEN json_type(body, '$.hourly') END AS htype FROM v),
u AS (
    SELECT *,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN body IS NULL THEN 'no_body'
                WHEN NOT valid THEN 'invalid_json'
                WHEN htype IS DISTINCT FROM 'OBJECT' THEN 'no_hourly' END AS reason
    FROM t)
SELECT fetch_id, station_id, latitude, longitude, fetched_at, received_at, http_status, body,
       reason IS NULL AS usable, reason,
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(body, '$.hourly.time') = 'ARRAY'
            THEN json_array_length(body, '$.hourly.time') END, 0) END::INTEGER AS n_times,
       CASE WHEN htype = 'OBJECT' AND json_type(body, '$.hourly.temperature_2m') = 'ARRAY'
            THEN json_array_length(body, '$.hourly.temperature_2m') END::INTEGER AS n_temperature,
       CASE WHEN htype = 'OBJECT' AND json_type(body, '$.hourly.relative_humidity_2m') = 'ARRAY'
            THEN json_array_length(body, '$.hourly.relative_humidity_2m') END::INTEGER
            AS n_humidity,
       CASE WHEN htype = 'OBJECT' AND json_type(body, '$.hourly.precipitation') = 'ARRAY'
            THEN json_array_length(body, '$.hourly.precipitation') END::INTEGER AS n_precipitation,
       CASE WHEN htype = 'OBJECT' AND json_type(body, '$.hourly.wind_speed_10m') = 'ARRAY'
            THEN json_array_length(body, '$.hourly.wind_speed_10m') END::INTEGER AS n_wind
FROM u"""

PARSE_PAYLOADS_SQL = f"""
SELECT fetch_id, station_id, usable, reason, n_times, n_temperature, n_humidity,
       n_precipitation, n_wind
FROM ({_PARSED_SQL})"""

QUARANTINE_BAD_PAYLOADS_SQL = f"""
WITH q AS (
    SELECT *, coalesce(reason,
        CASE WHEN n_times = 0 THEN 'no_time'
             WHEN n_temperature IS NULL OR n_humidity IS NULL OR n_precipitation IS NULL
                  OR n_wind IS NULL THEN 'missing_field'
             WHEN n_temperature <> n_times OR n_humidity <> n_times
                  OR n_precipitation <> n_times OR n_wind <> n_times
                  THEN 'length_mismatch' END) AS why
    FROM ({_PARSED_SQL}))
SELECT fetch_id, station_id, http_status, why AS reason,
       received_at > fetched_at + INTERVAL 1 HOUR AS received_late
FROM q WHERE why IS NOT NULL"""

EXPLODE_HOURLY_SQL = f"""
WITH u AS (SELECT * FROM ({_PARSED_SQL}) WHERE usable AND n_times > 0)
SELECT fetch_id, CAST(i AS INTEGER) AS pos, station_id,
       json_extract_string(body, '$.hourly.time[' || i || ']') AS time_text,
       try_strptime(json_extract_string(body, '$.hourly.time[' || i || ']'), '%Y-%m-%dT%H:%M')
           AS ts_utc,
       latitude, longitude,
       CAST(json_extract_string(body, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE)
           AS temperature_2m,
       CAST(json_extract_string(body, '$.hourly.relative_humidity_2m[' || i || ']') AS DOUBLE)
           AS relative_humidity_2m,
       CAST(json_extract_string(body, '$.hourly.precipitation[' || i || ']') AS DOUBLE)
           AS precipitation,
       CAST(json_extract_string(body, '$.hourly.wind_speed_10m[' || i || ']') AS DOUBLE)
           AS wind_speed_10m
FROM u, range(0, u.n_times) r(i)"""

# The hourly job in SQL: new loads numbered after the raw log in fetch order,
# then the incremental refresh over raw plus new rows, then the rollup.
HOURLY_REFRESH_END_TO_END_SQL = f"""
WITH e AS ({EXPLODE_HOURLY_SQL}),
f AS (SELECT fetch_id, fetched_at FROM ({_PARSED_SQL}) WHERE usable),
ids AS (
    SELECT fetch_id, (SELECT max(load_id) FROM raw_hourly)
           + dense_rank() OVER (ORDER BY fetched_at, fetch_id) AS load_id FROM f),
raw_all AS (
    SELECT row_id, load_id, station_id, ts_utc, latitude, longitude, temperature_2m,
           relative_humidity_2m, precipitation, wind_speed_10m FROM raw_hourly
    UNION ALL
    SELECT 'new' || e.fetch_id || '-' || e.pos, ids.load_id, e.station_id, e.ts_utc,
           e.latitude, e.longitude, e.temperature_2m,
           CAST(round(e.relative_humidity_2m) AS BIGINT), e.precipitation, e.wind_speed_10m
    FROM e JOIN ids USING (fetch_id)),
staged AS ({incremental_refresh_sql("raw_all")})
SELECT station_id, CAST(date_trunc('day', ts_utc) AS TIMESTAMP) AS day_utc,
       avg(temperature_2m) AS avg_temp_2m, min(temperature_2m) AS min_temp_2m,
       max(temperature_2m) AS max_temp_2m, avg(wind_speed_10m) AS avg_wind_10m,
       sum(precipitation) AS total_precipitation
FROM staged GROUP BY 1, 2"""

PAYLOAD_GRID_DRIFT_SQL = f"""
WITH u AS (
    SELECT station_id, latitude AS lat1, longitude AS lon1,
           TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) AS lat2,
           TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) AS lon2
    FROM ({_PARSED_SQL}) WHERE usable),
d AS (
    SELECT station_id, 2 * 6371.0 * asin(least(1.0, sqrt(
        pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
        + cos(radians(lat1)) * cos(radians(lat2))
          * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)))) AS drift_km
    FROM u)
SELECT station_id, count(*) AS fetches, avg(drift_km) AS mean_drift_km,
       max(drift_km) AS max_drift_km
FROM d WHERE drift_km IS NOT NULL GROUP BY station_id"""


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct fetch classified as usable or not, with array lengths."""
    return pl.parse_payloads(read_table(spark, data_dir, "payloads")).select(*PARSE_COLUMNS)


def explode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable payloads flattened to one row per hour, short arrays padded."""
    parsed = pl.parse_payloads(read_table(spark, data_dir, "payloads"))
    return pl.explode_hourly(parsed).select(*EXPLODE_COLUMNS)


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch that cannot be ingested, or would ingest with gaps."""
    parsed = pl.parse_payloads(read_table(spark, data_dir, "payloads"))
    return pl.quarantine_reasons(parsed)


def payload_grid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between requested coordinates and the answering grid point."""
    parsed = pl.parse_payloads(read_table(spark, data_dir, "payloads"))
    return pl.grid_drift(parsed)


def ingest_payloads(payloads: DataFrame, log: RawLog, store: TableStore,
                    blocking_gate: bool = False) -> DataFrame:
    """Append every usable, not yet ingested fetch to the raw log as a load.

    Unusable fetches are quarantined with a reason.  Fetches already in the
    log are skipped, so replaying the same payloads appends nothing.  The
    raw basic checks run on the appended rows.  Returns the appended rows
    with their ``fetch_id`` and ``pos``.
    """
    # Parsed once: quarantine, load numbering and flattening all read it.
    parsed = pl.parse_payloads(payloads).persist()
    try:
        with store.change():
            appended = _ingest_parsed(parsed, log, store)
    finally:
        parsed.unpersist()
    if blocking_gate and store.exists("raw_basic_checks"):
        quality.gate(store.read("raw_basic_checks"), "raw_basic_checks")
    return appended


def _ingest_parsed(parsed: DataFrame, log: RawLog, store: TableStore) -> DataFrame:
    unusable = pl.quarantine_reasons(parsed)
    if store.exists("quarantined_fetches"):
        unusable = unusable.join(store.read("quarantined_fetches").select("fetch_id"), "fetch_id",
                                 "left_anti")
    store.append(unusable, "quarantined_fetches")
    fresh = log.unknown(parsed.filter("usable"))
    ids = log.number(fresh)
    rows = pl.explode_hourly(fresh).join(ids, "fetch_id")
    rows = rows.select(
        "fetch_id", "pos", pl.row_id("load_id", "fetch_id", "pos").alias("row_id"), "load_id",
        "station_id", "ts_utc", "latitude", "longitude", "temperature_2m",
        pl.humidity_integer("relative_humidity_2m").alias("relative_humidity_2m"),
        "precipitation", "wind_speed_10m")
    first = ids.agg(F.min("load_id")).first()[0]
    if first is None:
        return rows.select(*INGEST_COLUMNS).limit(0)
    appended = log.append(rows, batch=first)
    checks = quality.run_checks(appended, quality.raw_basic_suite())
    record_checks(store, "raw_basic_checks", checks)
    return appended.select(*INGEST_COLUMNS)


def hourly_ingest(spark: SparkSession, data_dir: str,
                  store: TableStore | None = None) -> DataFrame:
    """Fetched payloads appended to the raw log as new loads.

    Given the ``store`` of an earlier run, fetches that it appended are skipped.
    """
    store = store or TableStore.for_job(spark, "hourly_ingest")
    log = RawLog(read_table(spark, data_dir, "raw_hourly"), store)
    return ingest_payloads(read_table(spark, data_dir, "payloads"), log, store)


def append_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log after appending all flattened payload rows as ONE new load.

    Nothing is deduplicated; ``new_row`` marks appended rows.  The load is
    written as its own batch, so appending it again with the same id
    replaces it.
    """
    store = TableStore.for_job(spark, "append_raw_load")
    log = RawLog(read_table(spark, data_dir, "raw_hourly"), store)
    parsed = pl.parse_payloads(read_table(spark, data_dir, "payloads"))
    load_id = log.max_load_id() + 1
    batch = pl.explode_hourly(parsed).select(
        pl.row_id(F.lit(load_id), "fetch_id", "pos").alias("row_id"),
        F.lit(load_id).cast("bigint").alias("load_id"), "station_id", "ts_utc", "latitude",
        "longitude", "temperature_2m",
        pl.humidity_integer("relative_humidity_2m").alias("relative_humidity_2m"),
        "precipitation", "wind_speed_10m", "fetch_id", "pos")
    log.append(batch, batch=load_id)
    old = log.base.withColumn("new_row", F.lit(False))
    new = log.appended().withColumn("new_row", F.lit(True))
    return old.unionByName(new).select(*RAW_COLUMNS, "new_row")


def fill_tables(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """Start a new store's staging and daily tables from the given staging table."""
    staged, daily = staged_table(store), daily_table(store)
    if not staged.is_filled():
        staged.fill(read_checked(spark, data_dir, "staged_hourly"))
    if not daily.is_filled():
        daily.fill(daily_rollup(staged.read()))


def refresh_days(changed: DataFrame, store: TableStore, as_of=None) -> DataFrame:
    """Roll up the station-days of ``changed`` hours again, and test the daily table.

    Returns the new rows of those days.
    """
    staged, table = staged_table(store), daily_table(store)
    days = changed.select("station_id", F.to_date("ts_utc").alias("_day")).distinct()
    hours = staged.read(staged.dates_of(changed)).withColumn("_day", F.to_date("ts_utc"))
    rolled = daily_rollup(hours.join(days, ["station_id", "_day"], "left_semi"))
    rolled = store.stage(quality.enforce_contract(rolled.select(*DAILY.names), DAILY),
                         "refreshed_days")
    with store.change():
        dates = table.upsert(rolled)
        record_checks(store, "daily_checks",
                      table.check(quality.daily_suite(as_of or utc_now()), dates))
    return rolled


def refresh(payloads: DataFrame, log: RawLog, store: TableStore, blocking_gate: bool = False,
            lookback_days: int = 3) -> dict[str, int]:
    """One run over stored tables: ingest, gate raw, merge staging, refresh days.

    Continues from what the run before left, and rewrites only the dates that
    change.  New loads become visible when they pass the gate's tests or it does not
    block; then staging and the daily table switch together.  A run that dies in
    between leaves both as they were, and the next one takes up its loads.  Returns
    what changed: ``new_fetches``, ``appended_rows`` and ``changed_hours``.
    """
    appended = ingest_payloads(payloads, log, store, blocking_gate)
    with store.change():
        changed = refresh_staging(log.read(), store, lookback_days)
        refresh_days(changed, store)
    return {"new_fetches": store.read("_scratch/load_ids").count(),
            "appended_rows": appended.count(), "changed_hours": changed.count()}


def hourly_refresh_end_to_end(spark: SparkSession, data_dir: str, blocking_gate: bool = False,
                              store: TableStore | None = None) -> DataFrame:
    """The hourly job: ingest, gate raw, refresh staging, refresh the daily table.

    The raw basic suite runs on the newly appended loads and its results are
    stored.  With ``blocking_gate`` a failed suite stops the job before
    staging; by default failures are reported and the run continues, since
    null measures from short arrays are expected in fresh loads.  Given the
    ``store`` of an earlier run, the job continues from that run's tables.
    """
    store = store or TableStore.for_job(spark, "hourly_refresh")
    log = RawLog(read_checked(spark, data_dir, "raw_hourly"), store)
    fill_tables(spark, data_dir, store)
    refresh(read_checked(spark, data_dir, "payloads"), log, store, blocking_gate)
    return daily_table(store).read()


def refresh_and_log(payloads: DataFrame, day: dt.date, log: RawLog, store: TableStore) -> None:
    """One refresh, with what it changed appended to the stored run log.

    A run that brings nothing new leaves no entry.
    """
    with store.change():
        _refresh_and_log(payloads, day, log, store)


def _refresh_and_log(payloads: DataFrame, day: dt.date, log: RawLog, store: TableStore) -> None:
    counts = refresh(payloads, log, store)
    if store.exists("refresh_runs") and not counts["appended_rows"] + counts["changed_hours"]:
        known = store.read("refresh_runs", REFRESH_RUNS).filter(F.col("run_day") == day)
        if not known.isEmpty():
            return
    row = {"run_day": day, "finished_at": utc_now(), **counts,
           "staged_rows": staged_table(store).row_count(),
           "daily_rows": daily_table(store).row_count()}
    store.append(payloads.sparkSession.createDataFrame(
        [tuple(row[name] for name in REFRESH_RUNS.names)], REFRESH_RUNS), "refresh_runs")


def scheduled_refresh_runs(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """The refresh job run once for each date that payloads arrived on, in order.

    Every run continues from the tables of the one before.  One row per date
    sums up what its runs changed and gives the tables' sizes after the last.
    """
    store = store or TableStore.for_job(spark, "scheduled_refresh")
    log = RawLog(read_checked(spark, data_dir, "raw_hourly"), store)
    fill_tables(spark, data_dir, store)
    payloads = read_checked(spark, data_dir, "payloads").withColumn("_day", F.to_date("received_at"))
    for (day,) in payloads.select("_day").distinct().orderBy("_day").collect():
        refresh_and_log(payloads.filter(F.col("_day") == day), day, log, store)
    if not store.exists("refresh_runs"):
        store.append(spark.createDataFrame([], REFRESH_RUNS), "refresh_runs")
    sizes = F.max_by(F.struct("staged_rows", "daily_rows"), "finished_at")
    return store.read("refresh_runs", REFRESH_RUNS).groupBy("run_day").agg(
        *(F.sum(c).alias(c) for c in ("new_fetches", "appended_rows", "changed_hours")),
        sizes.alias("sizes")).select("run_day", "new_fetches", "appended_rows", "changed_hours",
                                     "sizes.*")


def keep_refreshing(spark: SparkSession, data_dir: str, store: TableStore,
                    continuous: bool = True, interval: str = "1 hour", run=refresh_and_log):
    """Refresh the stored tables with newly arrived payload files every ``interval``.

    ``run(payloads, day, log, store)`` does the work of one interval.  Returns the running query; stop it or wait for it as the caller likes.
    """
    fill_tables(spark, data_dir, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        log = RawLog(read_table(spark, data_dir, "raw_hourly"), store)
        run(batch, utc_now().date(), log, store)

    return run_available(read_stream(spark, data_dir, "payloads").writeStream.foreachBatch(write),
                         store.path("_checkpoints/refresh"), continuous, interval)
