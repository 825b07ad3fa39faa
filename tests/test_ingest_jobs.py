import pytest

from cumulus.plans import ingest
from tests.oracle import assert_matches, scale_dir

CASES = [
    (ingest.parse_payloads, ingest.PARSE_PAYLOADS_SQL),
    (ingest.quarantine_bad_payloads, ingest.QUARANTINE_BAD_PAYLOADS_SQL),
    (ingest.explode_hourly, ingest.EXPLODE_HOURLY_SQL),
    (ingest.payload_grid_drift, ingest.PAYLOAD_GRID_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    assert_matches(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_refresh_matches_sql(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    assert_matches(ingest.hourly_refresh_end_to_end(spark, data_dir),
                   ingest.HOURLY_REFRESH_END_TO_END_SQL, data_dir)


def test_hourly_ingest_numbers_loads_after_the_log(spark, sf001):
    from tests.oracle import duck
    out = ingest.hourly_ingest(spark, sf001).toPandas()
    con = duck(sf001)
    max_raw = con.execute("SELECT max(load_id) FROM raw_hourly").fetchone()[0]
    expected = con.execute(ingest.EXPLODE_HOURLY_SQL).fetchdf()
    assert len(out) == len(expected)
    assert out["row_id"].is_unique
    assert (out["load_id"] > max_raw).all()
    per_fetch = out.groupby("fetch_id")["load_id"].nunique()
    assert (per_fetch == 1).all()
    order = con.execute(
        "SELECT DISTINCT fetch_id, fetched_at FROM payloads").fetchdf().set_index("fetch_id")
    loads = out.groupby("fetch_id")["load_id"].first().to_frame().join(order)
    ranked = loads.sort_values(["fetched_at"]).reset_index()
    ranked = loads.reset_index().sort_values(["fetched_at", "fetch_id"])
    assert ranked["load_id"].is_monotonic_increasing


def test_append_raw_load_adds_one_load(spark, sf001):
    from tests.oracle import duck
    result = ingest.append_raw_load(spark, sf001)
    assert result.schema["relative_humidity_2m"].dataType.simpleString() == "bigint"
    out = result.toPandas()
    con = duck(sf001)
    raw_n, max_load = con.execute("SELECT count(*), max(load_id) FROM raw_hourly").fetchone()
    batch_n = con.execute(f"SELECT count(*) FROM ({ingest.EXPLODE_HOURLY_SQL})").fetchone()[0]
    old, new = out[~out["new_row"]], out[out["new_row"]]
    assert len(old) == raw_n and len(new) == batch_n
    assert new["load_id"].nunique() == 1 and new["load_id"].iloc[0] == max_load + 1
    assert new["row_id"].is_unique and not set(new["row_id"]) & set(old["row_id"])


def test_appending_a_load_again_changes_nothing(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from cumulus.sources import payloads as pl
    from cumulus.sources.raw_log import RawLog
    from cumulus.sources.tables import TableStore, read_table
    store = TableStore(spark, f"{scratch}/append-twice")
    log = RawLog(read_table(spark, sf001, "raw_hourly"), store)
    rows = pl.explode_hourly(pl.parse_payloads(read_table(spark, sf001, "payloads"))).select(
        pl.row_id(F.lit(7), "fetch_id", "pos").alias("row_id"),
        F.lit(7).cast("bigint").alias("load_id"), "station_id", "ts_utc", "latitude",
        "longitude", "temperature_2m",
        pl.humidity_integer("relative_humidity_2m").alias("relative_humidity_2m"),
        "precipitation", "wind_speed_10m")
    log.append(rows, batch=7)
    first = sorted(r.row_id for r in log.read().select("row_id").collect())
    log.append(rows, batch=7)
    assert sorted(r.row_id for r in log.read().select("row_id").collect()) == first


def test_blocking_raw_gate_stops_before_staging(spark, sf001, scratch):
    from cumulus.operators.quality import CheckFailed
    from cumulus.sources.raw_log import RawLog
    from cumulus.sources.tables import TableStore, read_table
    store = TableStore(spark, f"{scratch}/blocking-gate")
    log = RawLog(read_table(spark, sf001, "raw_hourly"), store)
    # The appended loads carry null temperatures from short arrays, so the
    # blocking suite fails after the load and its results are written.
    with pytest.raises(CheckFailed):
        ingest.ingest_payloads(read_table(spark, sf001, "payloads"), log, store,
                               blocking_gate=True)
    assert store.exists("raw_basic_checks")
    assert not store.exists("staged_hourly")
