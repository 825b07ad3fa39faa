"""Jobs that find late backfills, report what they changed, and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import backfills
from cumulus.operators import forecast as fc
from cumulus.operators.rollup import daily_rollup
from cumulus.plans.common import read_checked
from cumulus.plans.daily import DAILY_ORDER
from cumulus.plans.ingest import fill_tables
from cumulus.sources.dated import daily_table, staged_table
from cumulus.sources.tables import TableStore, read_table

_LATE_SQL = """
late AS (
    SELECT load_id, station_id
    FROM raw_hourly JOIN (SELECT load_id, min(event_time)::TIMESTAMP AS begun
                          FROM load_runs GROUP BY load_id) USING (load_id)
    GROUP BY load_id, station_id
    HAVING min(ts_utc) < min(begun) - INTERVAL 3 DAY)"""


def _state_sql(compare: str) -> str:
    """Each late backfill's staging, from loads whose id compares with its own."""
    return f"""
    SELECT l.load_id AS backfill, r.* FROM late l
    JOIN raw_hourly r ON r.station_id = l.station_id AND r.load_id {compare} l.load_id
    QUALIFY row_number() OVER (PARTITION BY l.load_id, r.station_id, r.ts_utc
                               ORDER BY r.load_id DESC, r.row_id DESC) = 1"""


BACKFILL_IMPACT_SQL = f"""
WITH {_LATE_SQL},
old AS ({_state_sql("<")}),
new AS ({_state_sql("<=")}),
hours AS (
    SELECT n.backfill AS load_id, n.station_id,
           CAST(date_trunc('day', n.ts_utc) AS TIMESTAMP) AS day_utc,
           o.temperature_2m AS t_before, n.temperature_2m AS t_after,
           o.ts_utc IS NULL
           OR (o.latitude, o.longitude) IS DISTINCT FROM (n.latitude, n.longitude)
           OR o.temperature_2m IS DISTINCT FROM n.temperature_2m
           OR o.relative_humidity_2m IS DISTINCT FROM n.relative_humidity_2m
           OR o.precipitation IS DISTINCT FROM n.precipitation
           OR o.wind_speed_10m IS DISTINCT FROM n.wind_speed_10m AS changed
    FROM new n LEFT JOIN old o USING (backfill, station_id, ts_utc))
SELECT load_id, station_id, day_utc, count(*) FILTER (WHERE changed) AS changed_hours,
       avg(t_before) AS avg_before, avg(t_after) AS avg_after,
       round(avg(t_after) - avg(t_before), 6) AS avg_change
FROM hours GROUP BY load_id, station_id, day_utc HAVING bool_or(changed)"""

APPLY_LATE_BACKFILLS_SQL = f"""
WITH {_LATE_SQL},
hours AS (
    SELECT DISTINCT station_id, ts_utc FROM raw_hourly SEMI JOIN late USING (load_id, station_id)
    JOIN (SELECT station_id, max(ts_utc) - INTERVAL 3 DAY AS cutoff
          FROM staged_hourly GROUP BY station_id) USING (station_id)
    WHERE ts_utc < cutoff),
latest AS (
    SELECT r.* FROM raw_hourly r SEMI JOIN hours USING (station_id, ts_utc)
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc
                               ORDER BY load_id DESC, row_id DESC) = 1),
repaired AS (
    SELECT station_id, ts_utc, temperature_2m, wind_speed_10m, precipitation
    FROM staged_hourly ANTI JOIN hours USING (station_id, ts_utc)
    UNION ALL
    SELECT station_id, ts_utc, temperature_2m, wind_speed_10m, precipitation FROM latest),
old AS (
    SELECT station_id, date_trunc('day', ts_utc) AS day, avg(temperature_2m) AS old_avg_temp_2m
    FROM staged_hourly GROUP BY ALL)
SELECT r.station_id, CAST(date_trunc('day', r.ts_utc) AS TIMESTAMP) AS day_utc,
       avg(temperature_2m) AS avg_temp_2m, min(temperature_2m) AS min_temp_2m,
       max(temperature_2m) AS max_temp_2m, avg(wind_speed_10m) AS avg_wind_10m,
       sum(precipitation) AS total_precipitation, any_value(old_avg_temp_2m) AS old_avg_temp_2m
FROM repaired r
SEMI JOIN (SELECT DISTINCT station_id AS s, date_trunc('day', ts_utc) AS d FROM hours) h
     ON r.station_id = h.s AND date_trunc('day', r.ts_utc) = h.d
LEFT JOIN old o ON o.station_id = r.station_id AND o.day = date_trunc('day', r.ts_utc)
GROUP BY r.station_id, date_trunc('day', r.ts_utc)"""


def backfill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each late backfill changed, to judge whether tables and models need rebuilding."""
    raw = read_table(spark, data_dir, "raw_hourly")
    store = TableStore.for_job(spark, "backfill_impact")
    late = store.stage(backfills.late_backfills(raw, read_table(spark, data_dir, "load_runs")),
                       "late")
    return backfills.impact(raw, late, lambda df: store.stage(df, "versions")).select(
        "load_id", "station_id", "day_utc", "changed_hours", "avg_before", "avg_after",
        "avg_change")


def retrain(stations: DataFrame, store: TableStore) -> None:
    """Train the models of ``stations`` from the stored daily table and keep all others."""
    daily = daily_table(store).read().join(stations, "station_id", "left_semi")
    models = fc.train_models(store.stage(fc.series_frame(daily), "series"))
    if store.exists("models"):
        models = models.unionByName(store.read("models").join(stations, "station_id", "left_anti"))
    store.replace(models, "models")


def apply_late_backfills(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Repair staging, the daily table and models where late backfills reach.

    Only touched dates of staging and touched station-days of the daily table are
    rewritten.  Returns those station-days with their mean before the repair.
    Applying the same backfills again leaves the tables as they are.
    """
    raw = read_checked(spark, data_dir, "raw_hourly")
    store = store or TableStore.for_job(spark, "late_backfills")
    fill_tables(spark, data_dir, store)
    staged, daily = staged_table(store), daily_table(store)
    late = store.stage(backfills.late_backfills(raw, read_table(spark, data_dir, "load_runs")),
                       "late")
    hours = store.stage(backfills.repaired_hours(raw, late, staged.read()), "repaired_hours")
    days = hours.select("station_id", F.to_date("ts_utc").cast("timestamp_ntz").alias("day_utc")
                        ).distinct()
    old = days.join(daily.read(daily.dates_of(days)), ["station_id", "day_utc"], "left").select(
        "station_id", "day_utc", F.col("avg_temp_2m").alias("old_avg_temp_2m"))
    with store.change():
        staged.upsert(hours)
        rolled = store.stage(daily_rollup(staged.read(staged.dates_of(hours))).join(
            old, ["station_id", "day_utc"]).select(*DAILY_ORDER, "old_avg_temp_2m"), "repaired_days")
        daily.upsert(rolled)
        retrain(days.select("station_id").distinct(), store)
        return store.replace(rolled, "backfilled_days")
