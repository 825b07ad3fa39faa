"""Jobs that repair readings, plan fetches and labels, keep histories and report outages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.plans import enrich, history, repairs
from cumulus.schemas import MEASURES
from cumulus.sources.dated import staged_table
from cumulus.sources.tables import TableStore, read_table
from cumulus.streaming import outages
from tests.oracle import assert_matches, scale_dir

CASES = [
    (repairs.repair_bad_readings, repairs.REPAIR_BAD_READINGS_SQL),
    (repairs.plan_catch_up_fetches, repairs.PLAN_CATCH_UP_FETCHES_SQL),
    (history.reading_history, history.READING_HISTORY_SQL),
    (outages.stream_load_outages, outages.STREAM_LOAD_OUTAGES_SQL),
]


def _assert_matches(df, sql, data_dir):
    """Compare with 0 for missing load ids, which pandas would round with nulls among them."""
    for column in {"to_load_id", "source_load_id"} & set(df.columns):
        df = df.fillna(0, column)
        sql = f"SELECT * REPLACE (coalesce({column}, 0) AS {column}) FROM ({sql})"
    return assert_matches(df, sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    _assert_matches(job(spark, data_dir), sql, data_dir)


def test_missing_labels_are_requested_until_all_days_have_one(spark, odd):
    out = enrich.plan_missing_labels(spark, odd)
    assert assert_matches(out.select("station_id", "request_no", "input_days"),
                          enrich.PLAN_MISSING_LABELS_SQL, odd) > 0
    days = F.from_json("rows_json", "array<struct<day_utc:string>>")["day_utc"]
    assert out.filter(days != F.col("input_days")).isEmpty()


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("append").parquet(
        f"{folder}/{name}.parquet")


def test_each_measure_takes_its_own_newest_good_version(spark, tmp_path):
    hour = dt.datetime(2026, 3, 1, 5)
    nan = float("nan")
    _write(spark, tmp_path, "raw_hourly", [
        ("a", 1, 1, hour, 1.0, 2.0, 10.0, 50, 0.5, 3.0),
        ("b", 2, 1, hour, 1.0, 2.0, 11.0, 150, nan, 4.0),
        ("c", 3, 1, hour, 1.0, 2.0, None, 101, -1.0, 5.0),
        ("d", 3, 2, hour, 1.0, 2.0, 99.0, 40, 0.0, 5.0)])
    store = TableStore(spark, f"{tmp_path}/tables")
    found = repairs.repair_bad_readings(spark, str(tmp_path), store).collect()
    assert {(r.station_id, r.measure, r.new_value, r.source_load_id) for r in found} == {
        (1, "temperature_2m", 11.0, 2), (1, "relative_humidity_2m", 50.0, 1),
        (1, "precipitation", 0.5, 1), (2, "temperature_2m", None, None)}
    rows = {r.station_id: tuple(r[m] for m in MEASURES) for r in staged_table(store).read().collect()}
    assert rows == {1: (11.0, 50.0, 0.5, 5.0), 2: (None, 40.0, 0.0, 5.0)}
    assert store.read("daily_checks").count() > 0


def test_new_loads_extend_the_reading_history(spark, odd, tmp_path):
    raw = read_table(spark, odd, "raw_hourly")
    middle = raw.select(F.percentile_approx("load_id", 0.5)).first()[0]
    raw.filter(F.col("load_id") <= middle).write.parquet(f"{tmp_path}/raw_hourly.parquet")
    store = TableStore(spark, f"{tmp_path}/tables")
    first = history.reading_history(spark, str(tmp_path), store).count()
    out = history.reading_history(spark, odd, store)
    assert _assert_matches(out, history.READING_HISTORY_SQL, odd) > first > 0
    _assert_matches(history.reading_history(spark, odd, store), history.READING_HISTORY_SQL, odd)


def test_late_events_correct_outages(spark, tmp_path):
    # Load events made up for this test, as hours after a first success.
    store, start = TableStore(spark, f"{tmp_path}/tables"), dt.datetime(2026, 3, 1)

    def arrive(*hours, status="SUCCESS"):
        _write(spark, tmp_path, "load_runs", [
            (h, "load", 7, h, status, start + dt.timedelta(hours=h), 1, None) for h in hours])
        out = outages.stream_load_outages(spark, str(tmp_path), store).orderBy("last_success")
        return [r.hours for r in out.collect()]

    assert arrive(0, 100) == [100.0]
    assert arrive(40) == [40.0, 60.0]
    assert arrive(20, 70, 70) == []
    assert arrive(136, status="FAILURE") == []
    assert arrive(137, status="FAILURE") == [37.0]
    assert arrive(101, 300) == [199.0]
