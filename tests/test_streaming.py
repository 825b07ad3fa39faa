import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.plans import ingest, quality
from cumulus.sources.tables import TableStore, read_table
from cumulus.streaming import events, ingest as stream_ingest, load_quality, staging
from tests.oracle import assert_matches, duck, scale_dir

FIRST_SUCCESS_SQL = events.FIRST_SUCCESS_SQL

INGEST_SQL_COLUMNS = ["fetch_id", "pos", "station_id", "ts_utc", "latitude", "longitude",
                      "temperature_2m", "precipitation", "wind_speed_10m"]


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="cumulus-stream-"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_first_success_and_restart(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    store = _store(spark)
    first = events.daily_first_success(spark, data_dir, store)
    assert_matches(first, FIRST_SUCCESS_SQL, data_dir)
    again = events.daily_first_success(spark, data_dir, store)
    assert_matches(again, FIRST_SUCCESS_SQL, data_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_load_quality(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    store = _store(spark)
    assert_matches(load_quality.stream_load_quality(spark, data_dir, store),
                   quality.PER_LOAD_QUALITY_SQL, data_dir)
    assert_matches(load_quality.stream_load_quality(spark, data_dir, store),
                   quality.PER_LOAD_QUALITY_SQL, data_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_stage_and_rollup(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    store = _store(spark)
    out = staging.stream_stage_and_rollup(spark, data_dir, store)
    assert_matches(out, staging.STREAM_STAGE_AND_ROLLUP_SQL, data_dir)
    out = staging.stream_stage_and_rollup(spark, data_dir, store)
    assert_matches(out, staging.STREAM_STAGE_AND_ROLLUP_SQL, data_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_ingest_payloads(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    store = _store(spark)
    out = stream_ingest.stream_ingest_payloads(spark, data_dir, store)
    cols = ", ".join(INGEST_SQL_COLUMNS)
    sql = f"SELECT {cols} FROM ({ingest.EXPLODE_HOURLY_SQL})"
    assert_matches(out.select(*INGEST_SQL_COLUMNS), sql, data_dir)
    pdf = out.toPandas()
    max_raw = duck(data_dir).execute("SELECT max(load_id) FROM raw_hourly").fetchone()[0]
    assert (pdf["load_id"] > max_raw).all()
    assert pdf["row_id"].is_unique
    assert (pdf.groupby("fetch_id")["load_id"].nunique() == 1).all()
    again = stream_ingest.stream_ingest_payloads(spark, data_dir, store)
    assert again.count() == len(pdf)


def _split_copy(spark, src_dir, name, key, parts, dest):
    """Copy table ``name`` into ``dest`` as ``parts`` files, ordered by ``key``."""
    os.makedirs(dest, exist_ok=True)
    for other in ("raw_hourly", "staged_hourly", "payloads", "load_runs", "replies",
                  "stations"):
        if other != name and os.path.exists(f"{src_dir}/{other}.parquet"):
            shutil.copy(f"{src_dir}/{other}.parquet", f"{dest}/{other}.parquet")
    df = read_table(spark, src_dir, name)
    bucket = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"])
                                 .Window.orderBy(key))
    df = df.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        (df.filter(F.col("_part") == i).drop("_part").coalesce(1).write
         .mode("append").parquet(f"{dest}/{name}.parquet"))


def test_stream_stage_in_several_batches_equals_batch(spark, sf001, scratch, monkeypatch):
    dest = tempfile.mkdtemp(prefix="split-", dir=scratch)
    _split_copy(spark, sf001, "raw_hourly", "load_id", 4, dest)
    from cumulus.streaming import common
    original = common.read_stream

    def one_file_at_a_time(spark_, data_dir, name, max_files_per_trigger=None):
        return original(spark_, data_dir, name, 1)

    monkeypatch.setattr(staging, "read_stream", one_file_at_a_time)
    out = staging.stream_stage_and_rollup(spark, dest, _store(spark))
    assert_matches(out, staging.STREAM_STAGE_AND_ROLLUP_SQL, sf001)


def test_stream_ingest_in_several_batches(spark, sf001, scratch, monkeypatch):
    dest = tempfile.mkdtemp(prefix="split-", dir=scratch)
    _split_copy(spark, sf001, "payloads", "received_at", 3, dest)
    from cumulus.streaming import common
    original = common.read_stream

    def one_file_at_a_time(spark_, data_dir, name, max_files_per_trigger=None):
        return original(spark_, data_dir, name, 1)

    monkeypatch.setattr(stream_ingest, "read_stream", one_file_at_a_time)
    store = _store(spark)
    out = stream_ingest.stream_ingest_payloads(spark, dest, store)
    cols = ", ".join(INGEST_SQL_COLUMNS)
    assert_matches(out.select(*INGEST_SQL_COLUMNS),
                   f"SELECT {cols} FROM ({ingest.EXPLODE_HOURLY_SQL})", sf001)
    assert store.read("load_ids").select("batch_id").distinct().count() == 3


def _write_parts(spark, src_dir, name, key, parts, dest, only):
    """Write parts ``only`` (1-based) of table ``name`` ordered by ``key``."""
    from pyspark.sql import Window
    df = read_table(spark, src_dir, name).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in only:
        (df.filter(F.col("_part") == i).drop("_part").coalesce(1).write
         .mode("append").parquet(f"{dest}/{name}.parquet"))


def test_stream_stage_restart_midway_equals_batch(spark, sf001, scratch):
    dest = tempfile.mkdtemp(prefix="restart-", dir=scratch)
    shutil.copy(f"{sf001}/staged_hourly.parquet", f"{dest}/staged_hourly.parquet")
    _write_parts(spark, sf001, "raw_hourly", "load_id", 4, dest, [1, 2])
    store = _store(spark)
    staging.stream_stage_and_rollup(spark, dest, store)
    _write_parts(spark, sf001, "raw_hourly", "load_id", 4, dest, [3, 4])
    out = staging.stream_stage_and_rollup(spark, dest, store)
    assert_matches(out, staging.STREAM_STAGE_AND_ROLLUP_SQL, sf001)


def test_stream_ingest_restart_midway_and_redelivery(spark, sf001, scratch):
    dest = tempfile.mkdtemp(prefix="restart-", dir=scratch)
    shutil.copy(f"{sf001}/raw_hourly.parquet", f"{dest}/raw_hourly.parquet")
    _write_parts(spark, sf001, "payloads", "received_at", 3, dest, [1])
    store = _store(spark)
    stream_ingest.stream_ingest_payloads(spark, dest, store)
    # The second part arrives, and the first part is delivered again.
    _write_parts(spark, sf001, "payloads", "received_at", 3, dest, [1, 2, 3])
    out = stream_ingest.stream_ingest_payloads(spark, dest, store)
    cols = ", ".join(INGEST_SQL_COLUMNS)
    assert_matches(out.select(*INGEST_SQL_COLUMNS),
                   f"SELECT {cols} FROM ({ingest.EXPLODE_HOURLY_SQL})", sf001)
    assert out.select("row_id").distinct().count() == out.count()


def test_stream_load_quality_counts_late_repeats_once(spark, sf001, scratch):
    dest = tempfile.mkdtemp(prefix="quality-", dir=scratch)
    # Rows ordered by row id, so every load is split over several parts.
    _write_parts(spark, sf001, "raw_hourly", "row_id", 3, dest, [1])
    store = _store(spark)
    load_quality.stream_load_quality(spark, dest, store)
    _write_parts(spark, sf001, "raw_hourly", "row_id", 3, dest, [2, 3, 1])
    out = load_quality.stream_load_quality(spark, dest, store)
    assert_matches(out, quality.PER_LOAD_QUALITY_SQL, sf001)


def test_success_a_month_late_emits_one_request(spark, tmp_path):
    def arrive(event_id, day, hour):
        rows = [(event_id, "load", 7, event_id, "SUCCESS", dt.datetime(2026, *day, hour), 1, None)]
        spark.createDataFrame(rows, schemas.TABLES["load_runs"]).write.mode("append").parquet(
            str(tmp_path / "load_runs.parquet"))
        return sorted(r.run_key for r in events.daily_first_success(spark, str(tmp_path), store).collect())

    store = TableStore(spark, str(tmp_path / "store"))
    assert arrive(1, (5, 20), 1) == ["training-2026-05-20"]
    assert arrive(2, (4, 20), 1) == ["training-2026-04-20", "training-2026-05-20"]
    assert arrive(3, (4, 20), 9) == ["training-2026-04-20", "training-2026-05-20"]
