"""Applying raw loads to staging as they arrive, keeping the daily table current.

Loads count in ascending load id, however they arrive.  A load's cutoff for a
station is the latest hour staged before it minus the lookback (the epoch if
never staged); its rows at or after the cutoff replace or insert staged rows.
Because a skipped row is always older than the latest staged hour, that latest
hour is simply the maximum of the starting table's and of all smaller loads'.

So only loads that raise a station's latest hour are remembered, a staircase that
grows with the time covered and not with the number of loads.

Staged rows keep their load and row id, so rows of any load merge by comparing
ids, in any order and any number of times.  Only one thing can undo a merge: rows
that raise the cutoff of a greater load already applied.  A staged row then stands
before its load's cutoff, and its hour is chosen again from the raw log.

Staging and the daily table are partitioned by date; each micro-batch rewrites
only the dates it touched, from a finished copy that a replay uses again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators import staging
from cumulus.operators.rollup import daily_rollup
from cumulus.operators.sizing import broadcast_if_small
from cumulus.schemas import DAILY, STAGED_HOURLY, with_fields
from cumulus.sources.tables import TableStore, read_table
from cumulus.streaming.common import read_stream, run_available

EPOCH = "1970-01-01 00:00:00"
DAILY_COLUMNS = [f.name for f in DAILY.fields]

# Stored shapes, partition columns included: a partitioned table written from
# an empty frame has no data files to take a schema from.
STAGED_STORE = with_fields(STAGED_HOURLY, "load_id BIGINT, row_id STRING, ts_date DATE")
DAILY_STORE = with_fields(DAILY, "day_date DATE")
STEPS_STORE = "station_id BIGINT, load_id BIGINT, latest TIMESTAMP_NTZ, batch_id BIGINT"
STAGED_COLUMNS = [f.name for f in STAGED_STORE.fields]

# The same result stated as one batch query: loads applied in load-id order.
STREAM_STAGE_AND_ROLLUP_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_hourly),
per_load AS (
    SELECT station_id, load_id, max(ts_utc) AS mx FROM r GROUP BY 1, 2),
m0 AS (SELECT station_id, max(ts_utc) AS m0 FROM staged_hourly GROUP BY 1),
cut AS (
    SELECT p.station_id, p.load_id,
           CASE WHEN m0.m0 IS NULL AND prev IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
                ELSE greatest(coalesce(m0.m0, prev), coalesce(prev, m0.m0)) - INTERVAL 3 DAY
           END AS cutoff
    FROM (SELECT *, max(mx) OVER (PARTITION BY station_id ORDER BY load_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
          FROM per_load) p
    LEFT JOIN m0 USING (station_id)),
applied AS (
    SELECT r.* FROM r JOIN cut USING (station_id, load_id) WHERE r.ts_utc >= cut.cutoff
    QUALIFY row_number() OVER (PARTITION BY station_id, ts_utc
                               ORDER BY load_id DESC, row_id DESC) = 1),
staged AS (
    SELECT s.* FROM staged_hourly s
    WHERE NOT EXISTS (SELECT 1 FROM applied a
                      WHERE a.station_id = s.station_id AND a.ts_utc = s.ts_utc)
    UNION ALL
    SELECT station_id, ts_utc, latitude, longitude, temperature_2m,
           CAST(relative_humidity_2m AS DOUBLE), precipitation, wind_speed_10m FROM applied)
SELECT station_id, CAST(date_trunc('day', ts_utc) AS TIMESTAMP) AS day_utc,
       avg(temperature_2m) AS avg_temp_2m, min(temperature_2m) AS min_temp_2m,
       max(temperature_2m) AS max_temp_2m, avg(wind_speed_10m) AS avg_wind_10m,
       sum(precipitation) AS total_precipitation
FROM staged GROUP BY 1, 2"""


def _staged(store: TableStore) -> DataFrame:
    """Staging rows of the stream's table, placeholders left out."""
    return (store.read("staged_hourly", STAGED_STORE)
            .filter(F.col("station_id").isNotNull()))


def _with_placeholders(df: DataFrame, dates: list, column: str) -> DataFrame:
    """``df`` plus one all-null row for each of ``dates`` it has no row for.

    Rewriting partitions replaces only the partitions present in the data,
    so a date whose last row was removed keeps its old files unless a row
    for it is written.  Readers skip these rows (null station).
    """
    present = {r[0] for r in df.select(column).distinct().collect()}
    missing = [d for d in dates if d not in present]
    if not missing:
        return df
    spark = df.sparkSession
    fill = spark.createDataFrame([(d,) for d in missing], f"{column} DATE")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields
             if f.name != column]
    return df.unionByName(fill.select(*nulls, column))


def _cutoff(latest: Column, lookback_days: int) -> Column:
    """Where a load's rows begin to count when ``latest`` is the latest hour staged before it."""
    return F.coalesce(latest - F.make_dt_interval(F.lit(lookback_days)),
                      F.lit(EPOCH).cast("timestamp_ntz"))


def staircase(known: DataFrame, brought: DataFrame, seed_latest: DataFrame) -> DataFrame:
    """The loads that raise their station's latest hour above that of all smaller ones.

    ``known`` holds the steps so far and ``brought`` the latest hours of a batch's loads.
    ``reached`` is the latest hour up to and including the load, ``known_reached`` the
    same without this batch, and ``is_new`` marks steps to remember.
    """
    merged = (known.withColumn("known_latest", F.col("latest"))
              .unionByName(brought, allowMissingColumns=True)
              .groupBy("station_id", "load_id")
              .agg(F.max("latest").alias("latest"), F.max("known_latest").alias("known_latest"))
              .join(seed_latest, "station_id", "left"))
    by_load = Window.partitionBy("station_id").orderBy("load_id")
    upto = by_load.rowsBetween(Window.unboundedPreceding, 0)
    before = F.greatest("seed_latest", F.max("latest").over(
        by_load.rowsBetween(Window.unboundedPreceding, -1)))
    return (merged.withColumn("before", before)
            .withColumn("reached", F.greatest("seed_latest", F.max("latest").over(upto)))
            .withColumn("known_reached", F.greatest("seed_latest", F.max("known_latest").over(upto)))
            .withColumn("was_staged", F.max("known_latest").over(
                Window.partitionBy("station_id")).isNotNull())
            .filter(F.col("before").isNull() | (F.col("latest") > F.col("before")))
            .withColumn("is_new", ~F.col("latest").eqNullSafe(F.col("known_latest")))
            .drop("before", "known_latest", "seed_latest"))


def risen_cutoffs(steps: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Per station, the hours ``low <= ts_utc < high`` that a cutoff moved across.

    Only rows staged from loads can be there, so stations without any are left out.
    """
    low, high = (_cutoff(F.col(c), lookback_days) for c in ("known_reached", "reached"))
    return (steps.filter("was_staged").filter(high > low).groupBy("station_id")
            .agg(F.min(low).alias("low"), F.max(high).alias("high")))


def load_cutoffs(loads: DataFrame, steps: DataFrame, seed_latest: DataFrame,
                 lookback_days: int = 3) -> DataFrame:
    """The distinct ``station_id, load_id`` of ``loads`` with the ``cutoff`` of each."""
    smaller = (Window.partitionBy("station_id").orderBy("load_id")
               .rangeBetween(Window.unboundedPreceding, -1))
    wanted = loads.select("station_id", "load_id").distinct()
    latest = F.greatest("seed_latest", F.max("latest").over(smaller))
    return (wanted.withColumn("wanted", F.lit(True))
            .unionByName(steps.select("station_id", "load_id", "latest"), allowMissingColumns=True)
            .join(seed_latest, "station_id", "left")
            .withColumn("cutoff", _cutoff(latest, lookback_days))
            .filter("wanted").select("station_id", "load_id", "cutoff"))


def _init(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """Seed staging, the daily table and the starting latest hours once."""
    if not store.exists("staged_hourly/_SUCCESS"):
        staged = read_table(spark, data_dir, "staged_hourly")
        store.replace(_as_staged(staged), "staged_hourly", partition_by=["ts_date"])
    if not store.exists("daily/_SUCCESS"):
        daily = daily_rollup(_staged(store)).withColumn("day_date", F.to_date("day_utc"))
        store.replace(daily, "daily", partition_by=["day_date"])
    if not store.exists("seed_latest"):
        store.replace(_staged(store).groupBy("station_id")
                      .agg(F.max("ts_utc").alias("seed_latest")), "seed_latest")


def _as_staged(rows: DataFrame) -> DataFrame:
    """Rows of the starting table (no load) or of the raw log as the stream stores them."""
    if "load_id" not in rows.columns:
        rows = rows.withColumn("load_id", F.lit(None).cast("bigint")).withColumn(
            "row_id", F.lit(None).cast("string"))
    return (staging.cast_hourly(rows, carry=("load_id", "row_id"))
            .withColumn("ts_date", F.to_date("ts_utc")).select(*STAGED_COLUMNS))


def _between(low: dt.datetime, high: dt.datetime) -> Column:
    """``low <= ts_utc < high`` with literals, which file statistics can skip by."""
    low, high = (F.lit(str(hour)).cast("timestamp_ntz") for hour in (low, high))
    return (F.col("ts_utc") >= low) & (F.col("ts_utc") < high)


def _merge(batch: DataFrame, batch_id: int, store: TableStore, raw: DataFrame, seed: DataFrame,
           lookback_days: int) -> tuple[DataFrame, DataFrame]:
    """The touched dates of staging with ``batch`` applied, and the batch's new steps."""
    latest = store.read("seed_latest")
    brought = store.stage(batch.groupBy("station_id", "load_id")
                          .agg(F.max("ts_utc").alias("latest")), "brought_loads")
    known = store.read("steps", STEPS_STORE) if store.exists("steps") else (
        batch.sparkSession.createDataFrame([], STEPS_STORE))
    known = (known.filter(F.col("batch_id") < batch_id).drop("batch_id")
             .join(brought.select("station_id").distinct(), "station_id", "left_semi"))
    steps = store.stage(staircase(known, brought, latest), "steps")

    def with_cutoff(rows: DataFrame) -> DataFrame:
        cutoffs = load_cutoffs(rows, steps, latest, lookback_days)
        return rows.join(broadcast_if_small(cutoffs), ["station_id", "load_id"])

    def in_time(rows: DataFrame) -> DataFrame:
        return _as_staged(with_cutoff(rows).filter(F.col("ts_utc") >= F.col("cutoff")))

    delta = store.stage(in_time(batch), "delta")
    touched = {r[0] for r in delta.select("ts_date").distinct().collect()}

    risen = store.stage(risen_cutoffs(steps, lookback_days), "risen_cutoffs")
    low, high = risen.agg(F.min("low"), F.max("high")).first()
    undone = None
    if low is not None:
        dates = F.col("ts_date").between(F.lit(low.date()), F.lit(high.date()))
        moved = (_staged(store).filter(dates & _between(low, high) & F.col("load_id").isNotNull())
                 .join(broadcast_if_small(risen), "station_id")
                 .filter((F.col("ts_utc") >= F.col("low")) & (F.col("ts_utc") < F.col("high"))))
        undone = store.stage(with_cutoff(moved).filter(F.col("ts_utc") < F.col("cutoff"))
                             .select("station_id", "ts_utc", "ts_date"), "undone_hours")
        low, high = undone.agg(F.min("ts_utc"), F.max("ts_utc") + F.make_dt_interval(F.lit(1))).first()
    if low is not None:
        touched |= {r[0] for r in undone.select("ts_date").distinct().collect()}

    # The touched dates are few (bounded by the calendar); as literals they
    # prune the date partitions of staging and the daily table.
    touched = sorted(touched)
    rows = _staged(store).filter(F.col("ts_date").isin(touched))
    if low is not None:
        hours = broadcast_if_small(undone.select("station_id", "ts_utc"))
        key = ["station_id", "ts_utc"]
        again = store.stage(raw.filter(_between(low, high)).join(hours, key, "left_semi"),
                            "reopened_rows")
        rows = (rows.join(hours, key, "left_anti")
                .unionByName(_as_staged(seed.filter(_between(low, high)).join(hours, key, "left_semi")))
                .unionByName(in_time(again)))
    merged = staging.latest_per_key(rows.unionByName(delta), order=[
        F.col("load_id").desc_nulls_last(), F.col("row_id").desc_nulls_last()])
    merged = store.stage(merged, "chosen_rows")
    new_steps = steps.filter("is_new").select("station_id", "load_id", "latest")
    return _with_placeholders(merged, touched, "ts_date"), new_steps


def apply_loads(batch: DataFrame, batch_id: int, store: TableStore, raw: DataFrame,
                seed: DataFrame, lookback_days: int = 3) -> None:
    """Apply one micro-batch of raw rows to staging and refresh touched days.

    The result is the same as applying every load in id order, also when a load
    arrives in parts, late or twice.  ``raw`` is the raw log as it stands now
    and ``seed`` the starting staging table.

    The new content of all touched dates is stored before any table changes.  A
    batch replayed after a failure finds that copy and writes it again, so an
    interrupted overwrite loses nothing.
    """
    hours_name, steps_name = f"batch-{batch_id}-hours", f"batch-{batch_id}-steps"
    if not store.is_staged(hours_name):
        batch = batch.persist()
        try:
            merged, steps = _merge(batch, batch_id, store, raw, seed, lookback_days)
            store.stage(steps.withColumn("batch_id", F.lit(batch_id).cast("bigint")), steps_name)
            store.stage(merged, hours_name)
        finally:
            batch.unpersist()
    merged = store.staged(hours_name, STAGED_STORE)
    store.overwrite_partitions(merged, "staged_hourly", ["ts_date"])

    daily = store.stage(daily_rollup(merged.filter(F.col("station_id").isNotNull()))
                        .withColumn("day_date", F.to_date("day_utc")), "daily_days")
    touched = [r[0] for r in merged.select("ts_date").distinct().collect()]
    store.overwrite_partitions(_with_placeholders(daily, touched, "day_date"), "daily",
                               ["day_date"])
    store.overwrite_partitions(store.staged(steps_name, STEPS_STORE), "steps", ["batch_id"])
    store.drop_staged(hours_name)
    store.drop_staged(steps_name)


def stream_stage_and_rollup(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None,
                            lookback_days: int = 3) -> DataFrame:
    """Apply raw loads as they arrive and keep the daily table current.

    Starts from the given staging table, streams the raw log, and returns
    the daily table as it stands when the available input is processed.
    """
    store = store or TableStore.for_job(spark, "stream_stage_and_rollup")
    _init(spark, data_dir, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Read here, so that the raw log's newest files are listed.
        apply_loads(batch, batch_id, store, read_table(spark, data_dir, "raw_hourly"),
                    read_table(spark, data_dir, "staged_hourly"), lookback_days)

    stream = read_stream(spark, data_dir, "raw_hourly")
    run_available(stream.writeStream.foreachBatch(write), store.path("_checkpoints/staging"))
    return (store.read("daily", DAILY_STORE).filter(F.col("station_id").isNotNull())
            .select(*DAILY_COLUMNS))

