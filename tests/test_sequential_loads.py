"""Applying a batch of loads at once equals applying them one at a time.

The streaming staging job applies all loads of a micro-batch together, using
a running maximum of the loads' latest hours for the cutoffs.  This checks
it against a plain simulation that applies loads one by one, on generated
logs with several stations, overlapping loads, old rows and nulls, also when
rows arrive in any order and a batch is interrupted.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.sources.tables import TableStore
from cumulus.streaming import staging as ss

BASE = dt.datetime(2026, 3, 1)
LOOKBACK = dt.timedelta(days=3)
EPOCH = dt.datetime(1970, 1, 1)

raw_row = st.tuples(st.integers(1, 3), st.integers(1, 5), st.integers(0, 200),
                    st.one_of(st.none(), st.floats(-20, 40, allow_nan=False)),
                    st.integers(0, 3))
staged_row = st.tuples(st.integers(1, 3), st.integers(0, 200),
                       st.one_of(st.none(), st.floats(-20, 40, allow_nan=False)))


def _raw(rows):
    """(station, load, hour offset, temperature, suffix) -> raw records."""
    out = {}
    for station, load, hours, temp, suffix in rows:
        row_id = f"r{station}-{load}-{hours}-{suffix}"
        out[row_id] = (row_id, load, station, BASE + dt.timedelta(hours=hours), temp)
    return list(out.values())


def _sequential(staged, raw):
    table = {(s, ts): t for s, ts, t in staged}
    for load in sorted({r[1] for r in raw}):
        rows = [r for r in raw if r[1] == load]
        cutoffs = {}
        for station in {r[2] for r in rows}:
            hours = [ts for (s, ts) in table if s == station]
            cutoffs[station] = max(hours) - LOOKBACK if hours else EPOCH
        chosen = {}
        for row_id, _, station, ts, temp in sorted(rows, key=lambda r: r[0]):
            if ts >= cutoffs[station]:
                chosen[(station, ts)] = temp
        table.update(chosen)
    return table


def _write(path, name, schema, records):
    arrays = [pa.array([r[i] for r in records], type=t) for i, t in enumerate(schema)]
    pq.write_table(pa.Table.from_arrays(arrays, names=[f.name for f in schemas.TABLES[name]]),
                   os.path.join(path, f"{name}.parquet"))


def _start(spark, scratch, staged_rows, raw):
    """A store seeded with made-up staged rows, the seed and the raw log as frames."""
    staged = {(s, BASE + dt.timedelta(hours=h)): t for s, h, t in staged_rows}
    staged = [(s, ts, t) for (s, ts), t in staged.items()]
    folder = tempfile.mkdtemp(dir=scratch)
    _write(folder, "staged_hourly",
           [pa.int64(), pa.timestamp("us"), *[pa.float64()] * 6],
           [(s, ts, 1.0, 2.0, t, 50.0, 0.0, 3.0) for s, ts, t in staged])
    store = TableStore(spark, os.path.join(folder, "store"))
    ss._init(spark, folder, store)
    records = [(rid, load, s, ts, 1.0, 2.0, t, 50, 0.0, 3.0) for rid, load, s, ts, t in raw]
    seed = spark.read.schema(schemas.STAGED_HOURLY).parquet(f"{folder}/staged_hourly.parquet")
    return staged, store, seed, records


def _temperatures(store):
    return {(r.station_id, r.ts_utc): r.temperature_2m for r in ss._staged(store).collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(staged_row, max_size=12), st.lists(raw_row, min_size=1, max_size=25))
def test_batch_application_equals_sequential(spark, scratch, staged_rows, raw_rows):
    raw = _raw(raw_rows)
    staged, store, seed, records = _start(spark, scratch, staged_rows, raw)
    log = spark.createDataFrame(records, schemas.RAW_HOURLY)
    ss.apply_loads(log, 0, store, log, seed)
    assert _temperatures(store) == _sequential(staged, raw)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(staged_row, max_size=8), st.lists(raw_row, min_size=4, max_size=24),
       st.randoms(use_true_random=False), st.booleans())
def test_rows_of_loads_arriving_in_any_order_equal_sequential(spark, scratch, staged_rows,
                                                              raw_rows, rnd, all_listed):
    raw = _raw(raw_rows)
    staged, store, seed, records = _start(spark, scratch, staged_rows, raw)
    rnd.shuffle(records)
    cuts = [0, *sorted(rnd.randrange(len(records)) for _ in range(3)), len(records)]
    for batch_id, (low, high) in enumerate(zip(cuts, cuts[1:])):
        listed = records if all_listed else records[:high]
        ss.apply_loads(spark.createDataFrame(records[low:high], schemas.RAW_HOURLY), batch_id,
                       store, spark.createDataFrame(listed, schemas.RAW_HOURLY), seed)
    assert _temperatures(store) == _sequential(staged, raw)


def test_replay_after_an_interrupted_overwrite_keeps_all_rows(spark, scratch, monkeypatch):
    raw = _raw([(1, 1, 5, 20.0, 0)])
    staged, store, seed, records = _start(spark, scratch, [(2, 6, 11.0), (3, 7, 12.0)], raw)
    log = spark.createDataFrame(records, schemas.RAW_HOURLY)
    write = TableStore.overwrite_partitions

    def emptied(self, df, name, partition_by):
        write(self, ss._with_placeholders(df.limit(0), [BASE.date()], "ts_date"), name,
              partition_by)
        raise OSError("the machine went away")

    monkeypatch.setattr(TableStore, "overwrite_partitions", emptied)
    with pytest.raises(OSError):
        ss.apply_loads(log, 0, store, log, seed)
    assert not _temperatures(store)
    monkeypatch.setattr(TableStore, "overwrite_partitions", write)
    ss.apply_loads(log, 0, TableStore(spark, store.root), log, seed)
    assert _temperatures(store) == _sequential(staged, raw)


def test_only_loads_that_raise_the_latest_hour_are_remembered(spark, scratch):
    # Sixty made-up loads an hour apart; every twentieth reaches a day further ahead.
    raw = _raw([(1, load, hour, float(load), 0) for load in range(1, 61)
                for hour in (load, 24 * (1 + load // 20) + 60)])
    staged, store, seed, records = _start(spark, scratch, [(1, 0, 5.0)], raw)
    log = spark.createDataFrame(records, schemas.RAW_HOURLY)
    for batch_id, part in enumerate((F.col("load_id") <= 30, F.col("load_id") > 31,
                                     F.col("load_id") == 31)):
        ss.apply_loads(log.filter(part), batch_id, store, log, seed)
    assert _temperatures(store) == _sequential(staged, raw)
    assert store.read("steps").count() == 4
