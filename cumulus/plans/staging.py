"""Jobs that build the staging table from the raw log.

Each job takes a session and the folder holding the input tables and
returns its result as a DataFrame.  Jobs that persist a table write it to a
fresh :class:`~cumulus.sources.tables.TableStore` in the shared folder and
return the stored copy.  The ``*_SQL`` constants state each result in plain
SQL over the input tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import quality, staging
from cumulus.plans.common import read_checked, record_checks
from cumulus.schemas import RAW_HOURLY, STAGED_HOURLY
from cumulus.sources.dated import keep_latest_hours, latest_hours, staged_table
from cumulus.sources.tables import TableStore, read_table

STAGED_ORDER = [f.name for f in STAGED_HOURLY.fields]
RAW_ORDER = [f.name for f in RAW_HOURLY.fields]
LATEST_ORDER = ["station_id", "ts_utc", "load_id", "row_id", "latitude", "longitude",
                "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]

_LATEST_RAW_SQL = """
    SELECT * FROM raw_hourly
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc
                               ORDER BY load_id DESC, row_id DESC) = 1"""

_CAST_SQL = """
    SELECT station_id, ts_utc, latitude, longitude, temperature_2m,
           CAST(relative_humidity_2m AS DOUBLE) AS relative_humidity_2m,
           precipitation, wind_speed_10m"""

CAST_HOURLY_SQL = _CAST_SQL + " FROM raw_hourly"

LOOKBACK_FILTER_SQL = """
WITH cutoffs AS (
    SELECT station_id, max(ts_utc) - INTERVAL 3 DAY AS cutoff
    FROM staged_hourly GROUP BY station_id)
SELECT r.row_id, r.load_id, r.station_id, r.ts_utc, r.latitude, r.longitude,
       r.temperature_2m, r.relative_humidity_2m, r.precipitation, r.wind_speed_10m
FROM raw_hourly r LEFT JOIN cutoffs c USING (station_id)
WHERE r.ts_utc >= coalesce(c.cutoff, TIMESTAMP '1970-01-01 00:00:00')"""

LATEST_PER_KEY_SQL = f"""
SELECT station_id, ts_utc, load_id, row_id, latitude, longitude, temperature_2m,
       relative_humidity_2m, precipitation, wind_speed_10m
FROM ({_LATEST_RAW_SQL})"""

FULL_REFRESH_SQL = f"{_CAST_SQL} FROM ({_LATEST_RAW_SQL})"

UPSERT_BY_KEY_SQL = f"""
WITH delta AS ({FULL_REFRESH_SQL})
SELECT s.* FROM staged_hourly s
WHERE NOT EXISTS (SELECT 1 FROM delta d
                  WHERE d.station_id = s.station_id AND d.ts_utc = s.ts_utc)
UNION ALL
SELECT * FROM delta"""

def incremental_refresh_sql(raw: str = "raw_hourly") -> str:
    """Incremental staging refresh over the raw relation ``raw``."""
    return f"""
WITH cutoffs AS (
    SELECT station_id, max(ts_utc) - INTERVAL 3 DAY AS cutoff
    FROM staged_hourly GROUP BY station_id),
windowed AS (
    SELECT r.* FROM {raw} r LEFT JOIN cutoffs c USING (station_id)
    WHERE r.ts_utc >= coalesce(c.cutoff, TIMESTAMP '1970-01-01 00:00:00')),
latest AS (
    SELECT * FROM windowed
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc
                               ORDER BY load_id DESC, row_id DESC) = 1),
delta AS ({_CAST_SQL} FROM latest)
SELECT s.* FROM staged_hourly s
WHERE NOT EXISTS (SELECT 1 FROM delta d
                  WHERE d.station_id = s.station_id AND d.ts_utc = s.ts_utc)
UNION ALL
SELECT * FROM delta"""


INCREMENTAL_REFRESH_SQL = incremental_refresh_sql()

INCREMENTAL_VS_FULL_DIFF_SQL = f"""
WITH i AS ({INCREMENTAL_REFRESH_SQL}),
f AS ({FULL_REFRESH_SQL}),
j AS (
    SELECT coalesce(i.station_id, f.station_id) AS station_id,
           coalesce(i.ts_utc, f.ts_utc) AS ts_utc,
           i.station_id IS NOT NULL AS in_incremental,
           f.station_id IS NOT NULL AS in_full,
           CASE WHEN i.station_id IS NOT NULL AND f.station_id IS NOT NULL THEN
               concat_ws(',',
                   CASE WHEN i.latitude IS DISTINCT FROM f.latitude THEN 'latitude' END,
                   CASE WHEN i.longitude IS DISTINCT FROM f.longitude THEN 'longitude' END,
                   CASE WHEN i.temperature_2m IS DISTINCT FROM f.temperature_2m
                        THEN 'temperature_2m' END,
                   CASE WHEN i.relative_humidity_2m IS DISTINCT FROM f.relative_humidity_2m
                        THEN 'relative_humidity_2m' END,
                   CASE WHEN i.precipitation IS DISTINCT FROM f.precipitation
                        THEN 'precipitation' END,
                   CASE WHEN i.wind_speed_10m IS DISTINCT FROM f.wind_speed_10m
                        THEN 'wind_speed_10m' END)
           END AS differs
    FROM i FULL OUTER JOIN f ON i.station_id = f.station_id AND i.ts_utc = f.ts_utc)
SELECT * FROM j WHERE NOT in_incremental OR NOT in_full OR differs <> ''"""


def cast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in the staged schema, lineage columns dropped."""
    raw = read_table(spark, data_dir, "raw_hourly")
    return staging.cast_hourly(raw).select(*STAGED_ORDER)


def lookback_filter(spark: SparkSession, data_dir: str, lookback_days: int = 3) -> DataFrame:
    """Raw rows inside each station's lookback behind its latest staged hour."""
    raw = read_table(spark, data_dir, "raw_hourly")
    target = read_table(spark, data_dir, "staged_hourly")
    return staging.lookback_filter(raw, target, lookback_days=lookback_days).select(*RAW_ORDER)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest raw version of every station-hour, lineage kept."""
    raw = read_table(spark, data_dir, "raw_hourly")
    return staging.latest_per_key(raw).select(*LATEST_ORDER)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging with every station-hour of the latest raw versions replaced.

    The merged table is persisted in place of the target (in this run's
    table store) and returned from storage.
    """
    raw = read_table(spark, data_dir, "raw_hourly")
    target = read_table(spark, data_dir, "staged_hourly")
    store = TableStore.for_job(spark, "upsert_by_key")
    delta = store.stage(staging.full_refresh(raw), "delta")
    merged = staging.upsert_by_key(target, delta).select(*STAGED_ORDER)
    return store.replace(merged, "staged_hourly")


def refresh_staging(raw: DataFrame, store: TableStore, lookback_days: int = 3) -> DataFrame:
    """Merge the raw log into the stored staging table and test the result.

    Returns the station-hours that are new or have a changed value.  Only their
    dates are rewritten and tested, and the cutoffs come from a table with one row
    per station.
    """
    table = staged_table(store)
    delta = store.stage(quality.enforce_contract(staging.incremental_delta(
        raw, latest_hours(store), lookback_days=lookback_days).select(*STAGED_ORDER),
        STAGED_HOURLY), "delta")
    changed = store.stage(delta.subtract(table.read(table.dates_of(delta))), "changed_hours")
    with store.change():
        dates = table.upsert(changed)
        keep_latest_hours(store, changed)
        record_checks(store, "staging_checks", table.check(quality.staging_suite(), dates))
    return changed


def stage_hourly_incremental(spark: SparkSession, data_dir: str, lookback_days: int = 3,
                             store: TableStore | None = None) -> DataFrame:
    """Incremental staging refresh with a lookback and latest-version-wins merge.

    The schema is enforced on the stored inputs and before the write, and the fifteen staging
    tests judge the written table; their results are stored beside it.  Given the
    ``store`` of an earlier run, the job continues from its staging table.
    """
    raw = read_checked(spark, data_dir, "raw_hourly")
    store = store or TableStore.for_job(spark, "stage_hourly_incremental")
    table = staged_table(store)
    if not table.is_filled():
        table.fill(read_checked(spark, data_dir, "staged_hourly"))
    refresh_staging(raw, store, lookback_days)
    return table.read()


def stage_hourly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rebuilt from the whole raw log; replaces the staging table."""
    raw = read_checked(spark, data_dir, "raw_hourly")
    staged = quality.enforce_contract(staging.full_refresh(raw).select(*STAGED_ORDER),
                                      STAGED_HOURLY)
    store = TableStore.for_job(spark, "stage_hourly_full_refresh")
    return store.replace(staged, "staged_hourly")


def incremental_vs_full_diff(spark: SparkSession, data_dir: str,
                             lookback_days: int = 3) -> DataFrame:
    """Station-hours where the incremental refresh and a full rebuild disagree.

    Incremental refreshes skip raw revisions older than the lookback; this
    report shows exactly which hours that leaves stale or absent.
    """
    raw = read_table(spark, data_dir, "raw_hourly")
    target = read_table(spark, data_dir, "staged_hourly")
    store = TableStore.for_job(spark, "incremental_vs_full_diff")
    inc, full = staging.incremental_and_full(raw, target, lookback_days=lookback_days,
                                             materialize=lambda df: store.stage(df, "picked"))
    return staging.staging_diff(inc, full).select(
        "station_id", "ts_utc", "in_incremental", "in_full", "differs")

