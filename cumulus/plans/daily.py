"""Jobs over the daily rollup: the table itself, its tests and the reports.

The daily table is rebuilt from all staged history.  Reports read the
rollup, or the daily table of the ``store`` that the hourly job refreshes; the
daily tests take ``as_of`` instead of reading the clock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.labels import summary_text as summary_expr
from cumulus.operators import quality, reports
from cumulus.operators.rollup import daily_rollup
from cumulus.plans.common import read_checked, record_checks, utc_now
from cumulus.schemas import DAILY, READABLE_BEFORE_FIRST_LOAD
from cumulus.sources.dated import daily_table
from cumulus.sources.tables import TableStore, read_table

# The time the daily recency tests in these jobs measure from.
AS_OF = "2026-03-29 00:00:00"

DAILY_ORDER = [f.name for f in DAILY.fields]

DAILY_ROLLUP_SQL = """
SELECT station_id,
       CAST(date_trunc('day', ts_utc) AS TIMESTAMP) AS day_utc,
       avg(temperature_2m) AS avg_temp_2m,
       min(temperature_2m) AS min_temp_2m,
       max(temperature_2m) AS max_temp_2m,
       avg(wind_speed_10m) AS avg_wind_10m,
       sum(precipitation) AS total_precipitation
FROM staged_hourly
GROUP BY 1, 2"""

RULE_LABELS_SQL = f"""
SELECT station_id, day_utc, total_precipitation, avg_temp_2m,
       CASE WHEN total_precipitation > 1 THEN 'rainy'
            WHEN avg_temp_2m >= 26 THEN 'clear'
            WHEN avg_temp_2m <= 8 THEN 'cloudy'
            ELSE 'mild' END AS label
FROM ({DAILY_ROLLUP_SQL})"""

SUMMARY_TEXT_SQL = f"""
SELECT station_id, day_utc, avg_temp_2m,
       'Temp moyenne: ' || coalesce(printf('%.1f', round(round(avg_temp_2m, 9), 1) + 0.0), '') || '°C'
           AS summary
FROM ({DAILY_ROLLUP_SQL})"""

LATEST_DAYS_SQL = f"""
SELECT station_id, day_utc,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY day_utc DESC) AS INTEGER)
           AS day_rank,
       avg_temp_2m, min_temp_2m, max_temp_2m, avg_wind_10m, total_precipitation
FROM ({DAILY_ROLLUP_SQL})
QUALIFY day_rank <= 30
ORDER BY station_id, day_utc DESC"""

HISTORY_REPORT_SQL = f"""
SELECT station_id, day_utc, avg_temp_2m, min_temp_2m, max_temp_2m, total_precipitation
FROM ({DAILY_ROLLUP_SQL})
ORDER BY station_id, day_utc"""

LABEL_REPORT_SQL = f"""
SELECT station_id, day_utc,
       CASE WHEN total_precipitation > 1 THEN 'rainy'
            WHEN avg_temp_2m >= 26 THEN 'clear'
            WHEN avg_temp_2m <= 8 THEN 'cloudy'
            ELSE 'mild' END AS label,
       'Temp moyenne: ' || coalesce(printf('%.1f', round(round(avg_temp_2m, 9), 1) + 0.0), '') || '°C'
           AS summary
FROM ({DAILY_ROLLUP_SQL})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY day_utc DESC) <= 20
ORDER BY station_id, day_utc DESC"""

CHECK_EXPRESSION_SQL = f"""
WITH d AS ({DAILY_ROLLUP_SQL})
SELECT 'min_le_avg' AS check_name, count(*) AS row_count,
       count(*) FILTER (WHERE NOT (min_temp_2m <= avg_temp_2m)) AS failed_count,
       count(*) FILTER (WHERE NOT (min_temp_2m <= avg_temp_2m)) = 0 AS passed
FROM d
UNION ALL
SELECT 'max_ge_avg', count(*),
       count(*) FILTER (WHERE NOT (max_temp_2m >= avg_temp_2m)),
       count(*) FILTER (WHERE NOT (max_temp_2m >= avg_temp_2m)) = 0
FROM d"""

CHECK_ROW_COUNT_SQL = f"""
SELECT 'staged_hourly' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed
FROM staged_hourly
UNION ALL
SELECT 'daily', count(*), count(*) >= 1 FROM ({DAILY_ROLLUP_SQL})"""

CHECK_RECENCY_SQL = f"""
WITH d AS ({DAILY_ROLLUP_SQL}),
per AS (
    SELECT station_id, max(day_utc) AS latest_all,
           max(day_utc) FILTER (WHERE day_utc <= TIMESTAMP '{AS_OF}') AS latest_past
    FROM d GROUP BY station_id)
SELECT station_id, 'recency' AS form, latest_all AS latest,
       coalesce(latest_all >= TIMESTAMP '{AS_OF}' - INTERVAL 1 DAY, true) AS passed
FROM per
UNION ALL
SELECT station_id, 'recent_ignore_future', latest_past,
       coalesce(latest_past >= TIMESTAMP '{AS_OF}' - INTERVAL 1 DAY, false)
FROM per"""

_DAILY_CHECKS = (
    [("not_null:" + c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in
     ["day_utc", "avg_temp_2m", "min_temp_2m", "max_temp_2m", "avg_wind_10m",
      "total_precipitation"]]
    + [("range:" + c, f"count(*) FILTER (WHERE {c} NOT BETWEEN {lo} AND {hi})") for c, lo, hi in
       [("avg_temp_2m", -80, 60), ("min_temp_2m", -80, 60), ("max_temp_2m", -80, 60),
        ("avg_wind_10m", 0, 150), ("total_precipitation", 0, 1000)]]
    + [("min_le_avg", "count(*) FILTER (WHERE NOT (min_temp_2m <= avg_temp_2m))"),
       ("max_ge_avg", "count(*) FILTER (WHERE NOT (max_temp_2m >= avg_temp_2m))")])

DAILY_TEST_SUITE_SQL = f"""
WITH d AS ({DAILY_ROLLUP_SQL}),
c AS (
    SELECT 'row_count' AS check_name, CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END AS failed_count
    FROM d
    UNION ALL
    SELECT 'recency', CASE WHEN coalesce(max(day_utc) >= TIMESTAMP '{AS_OF}' - INTERVAL 1 DAY,
                                         true) THEN 0 ELSE 1 END FROM d
    UNION ALL
    SELECT 'recent_ignore_future',
           CASE WHEN coalesce(max(day_utc) FILTER (WHERE day_utc <= TIMESTAMP '{AS_OF}')
                              >= TIMESTAMP '{AS_OF}' - INTERVAL 1 DAY, false) THEN 0 ELSE 1 END
    FROM d
    UNION ALL
    SELECT 'unique:station_id,day_utc', count(*) FROM (
        SELECT station_id, day_utc FROM d WHERE station_id IS NOT NULL AND day_utc IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
""" + "\n    UNION ALL\n".join(f"    SELECT '{name}', {expr} FROM d" for name, expr in _DAILY_CHECKS) + """)
SELECT check_name, failed_count, failed_count = 0 AS passed, 'ERROR' AS severity FROM c"""


def staged_daily(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The daily table that refreshes of ``store`` maintain.

    Without one it is the rollup of the given staged table.
    """
    if store is not None and daily_table(store).is_filled():
        return daily_table(store).read()
    staged = read_table(spark, data_dir, "staged_hourly")
    return daily_rollup(staged).select(*DAILY_ORDER)


def build_daily_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild the daily table from all staged history.

    Enforces the daily schema, replaces the table, then runs the seventeen
    daily tests on what was written (results stored beside the table).
    """
    staged = read_checked(spark, data_dir, "staged_hourly")
    daily = quality.enforce_contract(daily_rollup(staged).select(*DAILY_ORDER), DAILY)
    store = TableStore.for_job(spark, "build_daily_rollup")
    out = store.replace(daily, "daily")
    suite = quality.daily_suite(as_of or utc_now())
    record_checks(store, "daily_checks", quality.run_checks(out, suite))
    return out


def ensure_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create the tables that reports read where they are missing, and describe them.

    A new store starts with the daily table alone.  One row per table and column.
    """
    if store is None:
        store = TableStore.for_job(spark, "ensure_tables")
        store.replace(staged_daily(spark, data_dir), "daily")
    created = store.ensure_tables(READABLE_BEFORE_FIRST_LOAD)
    parts = []
    for name in READABLE_BEFORE_FIRST_LOAD:
        table = store.read(name)
        columns = F.array(*(F.struct(F.lit(f.name).alias("column_name"),
                                     F.lit(quality.type_name(f.dataType)).alias("column_type"))
                            for f in table.schema.fields))
        parts.append(table.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.inline(columns), "row_count",
            F.lit(name in created).alias("created")))
    return reduce(DataFrame.unionByName, parts)


def rule_labels(spark: SparkSession, data_dir: str,
                store: TableStore | None = None) -> DataFrame:
    """Each station-day with its rule label."""
    daily = staged_daily(spark, data_dir, store)
    return reports.rule_labels(daily).select(
        "station_id", "day_utc", "total_precipitation", "avg_temp_2m", "label")


def summary_text(spark: SparkSession, data_dir: str,
                 store: TableStore | None = None) -> DataFrame:
    """Each station-day with its French mean-temperature summary."""
    daily = staged_daily(spark, data_dir, store)
    return daily.select("station_id", "day_utc", "avg_temp_2m",
                        summary_expr().alias("summary"))


def latest_days(spark: SparkSession, data_dir: str, n: int = 30,
                store: TableStore | None = None) -> DataFrame:
    """Each station's ``n`` newest daily rows, newest first."""
    daily = staged_daily(spark, data_dir, store)
    return (reports.latest_days(daily, n=n)
            .select("station_id", "day_utc", F.col("day_rank").cast("int").alias("day_rank"),
                    "avg_temp_2m", "min_temp_2m", "max_temp_2m", "avg_wind_10m",
                    "total_precipitation")
            .orderBy("station_id", F.col("day_utc").desc()))


def history_report(spark: SparkSession, data_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """Dashboard history: daily temperatures and precipitation in day order."""
    return reports.history_report(staged_daily(spark, data_dir, store))


def label_report(spark: SparkSession, data_dir: str, n: int = 20,
                 store: TableStore | None = None) -> DataFrame:
    """Dashboard table: each station's ``n`` newest days with label and summary."""
    return reports.label_report(staged_daily(spark, data_dir, store), n=n)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """min <= mean and max >= mean over the daily rows, compared exactly."""
    rules = [quality.Expression("min_le_avg", "min_temp_2m <= avg_temp_2m"),
             quality.Expression("max_ge_avg", "max_temp_2m >= avg_temp_2m")]
    res = quality.run_checks(staged_daily(spark, data_dir), rules)
    return res.select("check_name", "row_count", "failed_count", "passed")


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged and daily tables each hold at least one row."""
    staged = read_table(spark, data_dir, "staged_hourly")
    parts = [quality.run_checks(df, [quality.RowCount()])
             .select(F.lit(name).alias("table_name"), "row_count", "passed")
             for name, df in [("staged_hourly", staged),
                              ("daily", staged_daily(spark, data_dir))]]
    return parts[0].unionByName(parts[1])


def check_recency(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per station, both recency forms of the daily table against ``as_of``."""
    rules = [quality.Recency("day_utc", as_of, 1, False, "recency"),
             quality.Recency("day_utc", as_of, 1, True, "recent_ignore_future")]
    res = quality.run_checks(staged_daily(spark, data_dir), rules, keys=["station_id"])
    return res.select("station_id", F.col("check_name").alias("form"), "latest", "passed")


def daily_test_suite(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The seventeen daily tests over the rollup of the staged table."""
    res = quality.run_checks(staged_daily(spark, data_dir), quality.daily_suite(as_of))
    return res.select("check_name", "failed_count", "passed", "severity")
