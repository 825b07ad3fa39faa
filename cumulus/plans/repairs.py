"""Jobs that mend what earlier loads left: bad readings and hours never measured."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import catch_up, quality, repairs, staging
from cumulus.operators.backfills import load_starts
from cumulus.operators.rollup import daily_rollup
from cumulus.plans.common import read_checked, record_checks
from cumulus.plans.ingest import refresh_days
from cumulus.plans.staging import FULL_REFRESH_SQL
from cumulus.schemas import ddl
from cumulus.sources.dated import daily_table, staged_table
from cumulus.sources.raw_log import RawLog
from cumulus.sources.tables import TableStore, read_table

FETCH_PLAN = ddl("station_id BIGINT, start_date DATE, end_date DATE, open_hours BIGINT, "
                 "latitude DOUBLE, longitude DOUBLE")

# Brute force: look through all versions for every staged reading.
REPAIR_BAD_READINGS_SQL = f"""
WITH bounds(measure, lo, hi) AS (VALUES
    ('temperature_2m', -80, 60), ('relative_humidity_2m', 0, 100), ('precipitation', 0, 1000),
    ('wind_speed_10m', 0, 200)),
old AS (
    SELECT station_id, ts_utc, measure, v FROM ({FULL_REFRESH_SQL}) UNPIVOT INCLUDE NULLS (
        v FOR measure IN (temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m))),
versions AS (
    SELECT station_id, ts_utc, load_id, row_id, measure, v
    FROM (SELECT * REPLACE (relative_humidity_2m::DOUBLE AS relative_humidity_2m) FROM raw_hourly)
    UNPIVOT (v FOR measure IN (temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m))),
good AS (
    SELECT station_id, ts_utc, measure, v, load_id FROM versions JOIN bounds USING (measure)
    WHERE v BETWEEN lo AND hi
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc, measure
                               ORDER BY load_id DESC, row_id DESC) = 1)
SELECT old.station_id, old.ts_utc, old.measure, old.v AS old_value, good.v AS new_value,
       good.load_id AS source_load_id
FROM old JOIN bounds USING (measure) LEFT JOIN good USING (station_id, ts_utc, measure)
WHERE (old.v BETWEEN lo AND hi) IS NOT TRUE"""

PLAN_CATCH_UP_FETCHES_SQL = """
WITH b AS (SELECT load_id, min(event_time)::TIMESTAMP AS begun FROM load_runs GROUP BY load_id),
hours AS (
    SELECT unnest(generate_series(
        (SELECT min(event_time)::TIMESTAMP::DATE FROM load_runs)::TIMESTAMP,
        (SELECT max(event_time)::TIMESTAMP::DATE FROM load_runs)::TIMESTAMP - INTERVAL 1 HOUR,
        INTERVAL 1 HOUR)) AS ts_utc),
open AS (
    SELECT s.station_id, s.latitude, s.longitude, ts_utc::DATE AS day, count(*) AS hours
    FROM stations s, hours h
    WHERE s.active AND ts_utc::DATE > s.created_at::TIMESTAMP::DATE
      AND NOT EXISTS (SELECT 1 FROM raw_hourly r JOIN b USING (load_id)
                      WHERE r.station_id = s.station_id AND r.ts_utc = h.ts_utc
                        AND r.temperature_2m IS NOT NULL AND begun >= r.ts_utc)
    GROUP BY ALL)
SELECT station_id, min(day) AS start_date, max(day) AS end_date,
       CAST(sum(hours) AS BIGINT) AS open_hours, latitude, longitude
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run
      FROM open)
GROUP BY station_id, latitude, longitude, run"""


def repair_bad_readings(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Missing and impossible staged readings replaced by their newest good version.

    The latest version of an hour wins even when it is bad.  Repaired hours are written
    to the staging table and tested, and their days rolled up again.  Given the ``store``
    of the hourly job its tables are repaired, else they are first built from the raw log.
    """
    store = store or TableStore.for_job(spark, "repair_bad_readings")
    raw = RawLog(read_checked(spark, data_dir, "raw_hourly"), store).read()
    staged, daily = staged_table(store), daily_table(store)
    with store.change():
        if not staged.is_filled():
            staged.fill(staging.full_refresh(raw))
        if not daily.is_filled():
            daily.fill(daily_rollup(staged.read()))
        bad = store.stage(repairs.bad_hours(staged.read()), "bad_hours")
        found = store.replace(repairs.find_repairs(bad, raw), "repairs")
        repaired = store.stage(repairs.apply_repairs(bad, found), "repaired_hours")
        dates = staged.upsert(repaired)
        record_checks(store, "staging_checks", staged.check(quality.staging_suite(), dates))
        refresh_days(repaired, store)
    return found


def plan_catch_up_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that fill past hours never loaded or still holding a forecast.

    One row per request: a station and an unbroken range of dates.
    """
    events = read_table(spark, data_dir, "load_runs")
    first, last = events.agg(F.min("event_time").cast("timestamp_ntz"),
                             F.max("event_time").cast("timestamp_ntz")).first()
    if first is None or first.date() == last.date():
        return spark.createDataFrame([], FETCH_PLAN)
    period = first.date(), last.date() - dt.timedelta(days=1)
    settled = catch_up.settled_hours(read_table(spark, data_dir, "raw_hourly"), load_starts(events),
                                     *period)
    plan = catch_up.open_ranges(read_table(spark, data_dir, "stations"), settled, *period)
    return plan.select(*FETCH_PLAN.names)
