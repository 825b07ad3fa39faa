"""Quality jobs over the raw log, the staging table and the load events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import loads, quality
from cumulus.schemas import STAGED_HOURLY
from cumulus.sources.tables import read_table, table_path

# The time the freshness grades in these jobs measure age from.
FRESHNESS_AS_OF = "2026-03-27 00:00:00"

STAGED_ALL_COLUMNS = [f.name for f in STAGED_HOURLY.fields]

# Raw measure bounds (column, lo, hi, mostly, rule name).
RAW_RANGE_RULES = [
    ("latitude", -90.0, 90.0, 1.0, "latitude"),
    ("longitude", -180.0, 180.0, 1.0, "longitude"),
    ("temperature_2m", -80.0, 60.0, 1.0, "temperature_2m"),
    ("relative_humidity_2m", 0.0, 100.0, 1.0, "relative_humidity_2m"),
    ("precipitation", 0.0, 1000.0, 1.0, "precipitation"),
    ("wind_speed_10m", 0.0, 200.0, 1.0, "wind_speed_10m"),
    ("temperature_2m", -50.0, 60.0, 0.99, "temperature_2m_basic"),
]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS failed_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM staged_hourly"
    for c in STAGED_ALL_COLUMNS)

CHECK_UNIQUE_SQL = """
WITH s AS (
    SELECT count(*) AS n FROM staged_hourly
    WHERE station_id IS NOT NULL AND ts_utc IS NOT NULL
    GROUP BY station_id, ts_utc),
r AS (
    SELECT count(*) AS n FROM raw_hourly WHERE row_id IS NOT NULL GROUP BY row_id)
SELECT 'staged_hourly' AS table_name, 'station_id,ts_utc' AS key_columns,
       (SELECT count(*) FROM staged_hourly) AS row_count,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM s
UNION ALL
SELECT 'raw_hourly', 'row_id', (SELECT count(*) FROM raw_hourly),
       count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0),
       count(*) FILTER (WHERE n > 1) = 0
FROM r"""

CHECK_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, {lo} AS lo, {hi} AS hi, {mostly} AS mostly, "
    f"count({c}) AS checked, count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}) AS in_range, "
    f"CASE WHEN count({c}) = 0 THEN NULL ELSE "
    f"(count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}))::DOUBLE / count({c}) END AS share, "
    f"count({c}) = 0 OR (count(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi}))::DOUBLE "
    f"/ count({c}) >= {mostly} AS passed FROM raw_hourly"
    for c, lo, hi, mostly, name in RAW_RANGE_RULES)


def _freshness_sql(table: str, warn: int, error: int) -> str:
    return f"""
SELECT station_id, max(ts_utc) AS latest,
       epoch(TIMESTAMP '{FRESHNESS_AS_OF}' - max(ts_utc)) / 3600.0 AS age_hours,
       CASE WHEN epoch(TIMESTAMP '{FRESHNESS_AS_OF}' - max(ts_utc)) / 3600.0 > {error}
            THEN 'error'
            WHEN epoch(TIMESTAMP '{FRESHNESS_AS_OF}' - max(ts_utc)) / 3600.0 > {warn}
            THEN 'warn' ELSE 'pass' END AS status
FROM {table} GROUP BY station_id"""


SOURCE_FRESHNESS_SQL = _freshness_sql("raw_hourly", 6, 12)
STAGING_FRESHNESS_SQL = _freshness_sql("staged_hourly", 24, 36)

RAW_QUALITY_GATE_SQL = """
WITH c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE ts_utc IS NULL) AS ts_null,
           count(*) FILTER (WHERE temperature_2m IS NULL) AS t_null,
           count(temperature_2m) AS t_checked,
           count(*) FILTER (WHERE temperature_2m BETWEEN -50 AND 60) AS t_in
    FROM raw_hourly),
r AS (
    SELECT 'raw_basic' AS suite, 'ts_utc_not_null' AS check_name, n AS row_count,
           ts_null AS failed_count, ts_null = 0 AS passed FROM c
    UNION ALL
    SELECT 'raw_basic', 'temperature_not_null', n, t_null, t_null = 0 FROM c
    UNION ALL
    SELECT 'raw_basic', 'temperature_between', n, t_checked - t_in,
           t_checked = 0 OR t_in::DOUBLE / t_checked >= 0.99 FROM c
    UNION ALL
    SELECT 'raw_temperature', 'temperature_not_null', n, t_null, t_null = 0 FROM c)
SELECT suite, check_name, row_count, failed_count, passed, 'ERROR' AS severity,
       bool_and(passed) OVER (PARTITION BY suite) AS suite_passed
FROM r"""

_STAGING_RANGES = [(c, lo, hi) for c, lo, hi in quality.STAGED_RANGES]

STAGING_TEST_SUITE_SQL = "\nUNION ALL\n".join(
    ["SELECT 'row_count' AS check_name, CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END "
     "AS failed_count, count(*) >= 1 AS passed, 'ERROR' AS severity FROM staged_hourly"]
    + [f"SELECT 'not_null:{c}', count(*) FILTER (WHERE {c} IS NULL), "
       f"count(*) FILTER (WHERE {c} IS NULL) = 0, 'ERROR' FROM staged_hourly"
       for c in quality.STAGED_COLUMNS]
    + ["SELECT 'unique:station_id,ts_utc', count(*), count(*) = 0, 'ERROR' FROM ("
       "SELECT station_id, ts_utc FROM staged_hourly WHERE station_id IS NOT NULL "
       "AND ts_utc IS NOT NULL GROUP BY ALL HAVING count(*) > 1)"]
    + [f"SELECT 'range:{c}', count(*) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}), "
       f"count(*) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi}) = 0, 'ERROR' FROM staged_hourly"
       for c, lo, hi in _STAGING_RANGES])

SOURCE_TEST_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'not_null:{c}' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS failed_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed, 'ERROR' AS severity FROM raw_hourly"
    for c in ("ts_utc", "temperature_2m", "precipitation"))

PER_LOAD_QUALITY_SQL = """
SELECT load_id, count(*) AS rows, count(DISTINCT station_id) AS stations,
       min(ts_utc) AS first_hour, max(ts_utc) AS last_hour,
       count(*) FILTER (WHERE temperature_2m IS NULL) AS null_temperature,
       count(*) FILTER (WHERE temperature_2m NOT BETWEEN -50 AND 60) AS out_of_range,
       count(*) FILTER (WHERE temperature_2m IS NULL) = 0
       AND count(*) FILTER (WHERE temperature_2m NOT BETWEEN -50 AND 60)
           <= 0.01 * count(temperature_2m) AS passed
FROM (SELECT DISTINCT * FROM raw_hourly)
GROUP BY load_id"""

LOAD_OUTCOMES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM load_runs),
fin AS (
    SELECT load_id, station_id, status, rows_written FROM ev
    WHERE status IN ('SUCCESS', 'FAILURE')
    QUALIFY row_number() OVER (PARTITION BY load_id, station_id
                               ORDER BY event_time DESC, event_id DESC) = 1),
s AS (
    SELECT load_id, station_id,
           min(event_time) FILTER (WHERE status = 'STARTED') AS started_at,
           count(DISTINCT event_id) FILTER (WHERE status = 'FAILURE') AS failures
    FROM ev GROUP BY load_id, station_id),
w AS (
    SELECT load_id, station_id, count(DISTINCT row_id) AS raw_rows
    FROM raw_hourly GROUP BY load_id, station_id)
SELECT s.load_id, s.station_id, s.started_at, fin.status AS final_status, s.failures,
       CASE WHEN fin.status = 'SUCCESS' THEN fin.rows_written END AS reported_rows,
       coalesce(w.raw_rows, 0) AS raw_rows,
       coalesce(CASE WHEN fin.status = 'SUCCESS' THEN fin.rows_written END
                = coalesce(w.raw_rows, 0), false) AS consistent
FROM s LEFT JOIN fin USING (load_id, station_id) LEFT JOIN w USING (load_id, station_id)"""

STATION_DAY_COVERAGE_SQL = """
SELECT station_id, CAST(date_trunc('day', ts_utc) AS TIMESTAMP) AS day_utc,
       count(DISTINCT date_trunc('hour', ts_utc)) AS hours_present,
       count(DISTINCT CASE WHEN temperature_2m IS NOT NULL
                      THEN date_trunc('hour', ts_utc) END) AS hours_with_value,
       24 - count(DISTINCT date_trunc('hour', ts_utc)) AS missing_hours,
       count(DISTINCT date_trunc('hour', ts_utc)) = 24
       AND count(DISTINCT CASE WHEN temperature_2m IS NOT NULL
                          THEN date_trunc('hour', ts_utc) END) = 24 AS complete
FROM staged_hourly GROUP BY 1, 2"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every staged column; a column with a null fails."""
    staged = read_table(spark, data_dir, "staged_hourly")
    rules = [quality.NotNull(c, name=c) for c in STAGED_ALL_COLUMNS]
    return quality.run_checks(staged, rules).select(
        F.col("check_name").alias("column_name"), "row_count", "failed_count", "passed")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated keys in staging (station-hour) and in raw (row id)."""
    parts = []
    for table, cols in [("staged_hourly", ("station_id", "ts_utc")), ("raw_hourly", ("row_id",))]:
        df = read_table(spark, data_dir, table)
        res = quality.run_checks(df, [quality.Unique(cols)])
        parts.append(res.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            "row_count", F.col("failed_count").alias("duplicate_keys"),
            F.col("checked").alias("duplicate_rows"), "passed"))
    return parts[0].unionByName(parts[1])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measures against inclusive bounds, one fused pass over the log."""
    raw = read_table(spark, data_dir, "raw_hourly")
    rules = [quality.InRange(c, lo, hi, mostly, name) for c, lo, hi, mostly, name in
             RAW_RANGE_RULES]
    return quality.run_checks(raw, rules).select(
        F.col("check_name").alias("rule_name"), "lo", "hi", "mostly", "checked", "in_range",
        "share", "passed")


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored schemas of staging and raw compared with the staged contract.

    Reads each table's schema as stored (not the declared read schema), so
    drift shows.  A writer calls :func:`cumulus.operators.quality.enforce_contract`
    to stop on drift; this job reports it.
    """
    tables = {name: spark.read.parquet(table_path(data_dir, name)).schema
              for name in ("staged_hourly", "raw_hourly")}
    return quality.contract_report(spark, tables, STAGED_HOURLY)


def source_freshness(spark: SparkSession, data_dir: str,
                     as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Per station age of the raw log's newest hour: warn after 6 h, error after 12 h."""
    raw = read_table(spark, data_dir, "raw_hourly")
    return quality.freshness(raw, as_of, 6, 12)


def staging_freshness(spark: SparkSession, data_dir: str,
                      as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Per station age of staging's newest hour: warn after 24 h, error after 36 h."""
    staged = read_table(spark, data_dir, "staged_hourly")
    return quality.freshness(staged, as_of, 24, 36)


def raw_suites(raw: DataFrame) -> DataFrame:
    """The two blocking raw suites in one pass, with each suite's verdict."""
    basic = quality.raw_basic_suite()
    rules = basic + [quality.NotNull("temperature_2m", "temperature_not_null#t")]
    res = quality.run_checks(raw, rules)
    suite = F.when(F.col("check_name").endswith("#t"), "raw_temperature").otherwise("raw_basic")
    res = res.select(suite.alias("suite"),
                     F.regexp_replace("check_name", "#t$", "").alias("check_name"),
                     "row_count", "failed_count", "passed", "severity")
    verdict = res.groupBy("suite").agg(F.bool_and("passed").alias("suite_passed"))
    return res.join(verdict, "suite")


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocking raw suites over the whole raw log."""
    return raw_suites(read_table(spark, data_dir, "raw_hourly"))


def source_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, temperature and precipitation are never null in the raw log."""
    res = quality.run_checks(read_table(spark, data_dir, "raw_hourly"), quality.source_suite())
    return res.select("check_name", "failed_count", "passed", "severity")


def staging_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen staging tests."""
    staged = read_table(spark, data_dir, "staged_hourly")
    res = quality.run_checks(staged, quality.staging_suite())
    return res.select("check_name", "failed_count", "passed", "severity")


def per_load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw load checked on its own, so one bad load blocks only itself."""
    raw = read_table(spark, data_dir, "raw_hourly")
    return loads.per_load_quality(raw).select(
        "load_id", "rows", "stations", "first_hour", "last_hour", "null_temperature",
        "out_of_range", "passed")


def station_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours present and hours with a temperature per staged station-day."""
    staged = read_table(spark, data_dir, "staged_hourly")
    return quality.day_coverage(staged).select(
        "station_id", "day_utc", F.col("hours_present").cast("bigint").alias("hours_present"),
        F.col("hours_with_value").cast("bigint").alias("hours_with_value"),
        F.col("missing_hours").cast("bigint").alias("missing_hours"), "complete")


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (load, station)'s final event status reconciled with its raw rows."""
    events = read_table(spark, data_dir, "load_runs")
    raw = read_table(spark, data_dir, "raw_hourly")
    return loads.load_outcomes(events, raw)
