"""Operators on small rows built here, including awkward ones."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.operators import enrich as en
from cumulus.operators import forecast as fc
from cumulus.operators import quality, staging
from cumulus.operators.rollup import daily_rollup
from cumulus.sources import payloads as pl
from cumulus.sources.raw_log import RawLog
from cumulus.sources.tables import TableStore

T = dt.datetime


def raw_rows(spark, rows):
    """rows: (row_id, load_id, station, ts, temperature)."""
    data = [(r, load, st, ts, 1.0, 2.0, temp, 50, 0.0, 3.0) for r, load, st, ts, temp in rows]
    return spark.createDataFrame(data, schemas.RAW_HOURLY)


def staged_rows(spark, rows):
    """rows: (station, ts, temperature)."""
    data = [(st, ts, 1.0, 2.0, temp, 50.0, 0.0, 3.0) for st, ts, temp in rows]
    return spark.createDataFrame(data, schemas.STAGED_HOURLY)


def test_newest_version_wins_even_when_null(spark):
    ts = T(2026, 3, 4, 0)
    raw = raw_rows(spark, [("z", 1, 1, ts, 10.0), ("a", 2, 1, ts, 11.0), ("b", 2, 1, ts, None)])
    got = staging.latest_per_key(raw).collect()
    assert len(got) == 1 and got[0].row_id == "b" and got[0].temperature_2m is None


def test_identical_repeats_collapse(spark):
    ts = T(2026, 3, 4, 0)
    raw = raw_rows(spark, [("a", 1, 1, ts, 10.0), ("a", 1, 1, ts, 10.0)])
    assert staging.latest_per_key(raw).count() == 1


def test_lookback_ignores_old_replaces_recent_inserts_new(spark):
    target = staged_rows(spark, [(1, T(2026, 3, 7, 22), 1.0), (1, T(2026, 3, 7, 23), 1.0),
                                 (1, T(2026, 3, 10, 23), 1.0), (2, T(2026, 3, 1, 0), 5.0)])
    raw = raw_rows(spark, [("a", 9, 1, T(2026, 3, 7, 22), 2.0), ("b", 9, 1, T(2026, 3, 7, 23), 2.0),
                           ("c", 9, 1, T(2026, 3, 11, 0), 2.0), ("d", 9, 3, T(2020, 1, 1, 0), 7.0)])
    out = {(r.station_id, r.ts_utc): r.temperature_2m
           for r in staging.stage_hourly(raw, target).collect()}
    assert out[(1, T(2026, 3, 7, 22))] == 1.0
    assert out[(1, T(2026, 3, 7, 23))] == 2.0
    assert out[(1, T(2026, 3, 11, 0))] == 2.0
    assert out[(2, T(2026, 3, 1, 0))] == 5.0
    assert out[(3, T(2020, 1, 1, 0))] == 7.0
    assert len(out) == 6


def test_staging_refresh_is_idempotent(spark, sf001):
    from cumulus.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_hourly")
    target = read_table(spark, sf001, "staged_hourly")
    once = staging.stage_hourly(raw, target).toPandas()
    once_df = spark.createDataFrame(once, schemas.STAGED_HOURLY)
    twice = staging.stage_hourly(raw, once_df).toPandas()
    key = ["station_id", "ts_utc"]
    a = once.sort_values(key).reset_index(drop=True)
    b = twice.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_all_null_precipitation_sums_to_null(spark):
    df = spark.createDataFrame(
        [(1, T(2026, 3, 4, h), 1.0, 2.0, 10.0 + h, 50.0, None, 3.0) for h in range(3)],
        schemas.STAGED_HOURLY)
    row = daily_rollup(df).first()
    assert row.total_precipitation is None and row.avg_temp_2m == pytest.approx(11.0)


def _payloads(spark, bodies, status=200):
    rows = [(i + 1, 10, 36.8, 10.1, T(2026, 3, 4), T(2026, 3, 4), status, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def test_measures_follow_the_length_of_time(spark):
    # Arrays that are too long, too short, empty and absent.
    hours = {"time": [f"2026-05-09T{h:02}:00" for h in (21, 22, 23)],
             "temperature_2m": [-3.5, -4.25, -6.0, 99.0], "relative_humidity_2m": [88],
             "precipitation": []}
    body = json.dumps({"hourly": hours}) + "\n"
    rows = pl.explode_hourly(pl.parse_payloads(_payloads(spark, [body]))).orderBy("pos").collect()
    assert [r.temperature_2m for r in rows] == [-3.5, -4.25, -6.0]
    assert [r.relative_humidity_2m for r in rows] == [88.0, None, None]
    assert {(r.precipitation, r.wind_speed_10m) for r in rows} == {(None, None)}
    assert rows[2].ts_utc == T(2026, 5, 9, 23)


@pytest.mark.parametrize("body,reason", [
    ('{"latitude": 1}', "no_hourly"), ('{"hourly": [1, 2]}', "no_hourly"),
    ('{"hourly": {"time": ["2026-03-04T00:00"]', "invalid_json"), (None, "no_body"),
    ('{"hourly": {}} trailing', "invalid_json")])
def test_unusable_payloads(spark, body, reason):
    parsed = pl.parse_payloads(_payloads(spark, [body])).first()
    assert not parsed.usable and parsed.reason == reason


def test_empty_hourly_gives_no_rows_and_no_time_reason(spark):
    parsed = pl.parse_payloads(_payloads(spark, ['{"hourly": {}}']))
    assert pl.explode_hourly(parsed).count() == 0
    assert pl.quarantine_reasons(parsed).first().reason == "no_time"


def test_replayed_ingest_appends_nothing(spark, sf001, scratch):
    from cumulus.plans import ingest
    from cumulus.sources.tables import read_table
    store = TableStore(spark, f"{scratch}/replay")
    log = RawLog(read_table(spark, sf001, "raw_hourly"), store)
    payloads = read_table(spark, sf001, "payloads")
    first = ingest.ingest_payloads(payloads, log, store).count()
    assert first > 0
    assert ingest.ingest_payloads(payloads, log, store).count() == 0
    assert log.appended().count() == first


def _reply(content, status=200, days=("2026-03-03",), error=None):
    body = {"choices": [{"message": {"content": content}}]}
    if error is not None:
        body["error"] = error
    return (1, 7, T(2026, 3, 5), "m", list(days), status, json.dumps(body))


def _review(spark, replies):
    df = spark.createDataFrame([(i + 1, *r[1:]) for i, r in enumerate(replies)],
                               schemas.REPLIES)
    return en.review_replies(df)


def test_reply_verdicts(spark):
    # Model replies below are made up for the test.
    ok = '[{"day_utc": "2026-03-03", "label": "clear"}]'
    reviewed = _review(spark, [
        _reply(ok), _reply(ok, status=429), _reply(ok, error={"message": "busy"}),
        _reply(None), _reply("it will stay dry"),
        _reply('[{"day_utc": "2026-03-03"}]', days=("2026-03-03", "2026-03-02"))])
    reasons = [r.reason for r in reviewed.orderBy("request_id").collect()]
    assert reasons == [None, "http", "error", "no_content", "no_array", "length_mismatch"]


def test_arrays_are_looked_for_once_per_reply(spark, capsys):
    # A model reply made up for the test.
    ok = '[{"day_utc": "2026-03-03", "label": "clear", "summary": "Beau temps"}]'
    days = en.labelled_days(_review(spark, [_reply(ok), _reply("it will stay dry")]))
    capsys.readouterr()
    days.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert [(r.request_id, r.label) for r in days.collect()] == [(1, "clear")]


def test_replies_reach_python_in_small_batches(spark, capsys):
    # A model reply made up for the test.
    _review(spark, [_reply('[{"day_utc": "2026-03-03", "label": "clear"}]')]).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_repeated_day_multiplies_and_missing_day_is_null(spark):
    # A made-up reply that names day A twice and never names day B.
    content = json.dumps([{"day_utc": "A", "label": "clear"}, {"day_utc": "A", "label": "rainy"}])
    reviewed = _review(spark, [_reply(content, days=("A", "B"))])
    rows = en.attach_labels(reviewed, en.reply_elements(reviewed)).collect()
    assert sorted((r.day_utc, r.label or "") for r in rows) == [("A", "clear"), ("A", "rainy"),
                                                                ("B", "")]


def test_range_mostly_threshold(spark):
    def run(bad):
        vals = [(float(v),) for v in [10.0] * (100 - bad) + [100.0] * bad]
        df = spark.createDataFrame(vals, "t double")
        return quality.run_checks(df, [quality.InRange("t", -50, 60, 0.99)]).first().passed
    assert run(1) and not run(2)


def test_recency_with_only_future_rows(spark):
    df = spark.createDataFrame([(T(2026, 4, 1),)], "day_utc timestamp_ntz")
    rules = [quality.Recency("day_utc", "2026-03-29 00:00:00", 1, False),
             quality.Recency("day_utc", "2026-03-29 00:00:00", 1, True)]
    got = {r.check_name: r.passed for r in quality.run_checks(df, rules).collect()}
    assert got == {"recency": True, "recent_ignore_future": False}


@pytest.mark.parametrize("labels,passed", [([], False), (["clear"] * 99 + [None], True),
                                           (["clear"] * 29 + [None], False),
                                           (["clear", "mild"], False)])
def test_label_gate_cases(spark, labels, passed):
    rows = [(1, lab) for lab in labels]
    enriched = spark.createDataFrame(rows, "station_id bigint, label string")
    series = spark.createDataFrame([(1,)], "station_id bigint")
    assert en.label_gate(enriched, series).first().passed == passed


def test_unique_counts_keys_and_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")],
                               "k bigint, v string")
    row = quality.run_checks(df, [quality.Unique(("k", "v"))]).first()
    assert (row.failed_count, row.checked, row.row_count) == (1, 2, 5)


def test_contract_stops_drift(spark):
    df = spark.createDataFrame([(1, 2.0)], "station_id bigint, extra double")
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(df, schemas.STAGED_HOURLY)


def test_keyed_fit_equals_separate_fits_and_numpy(spark):
    rng = np.random.default_rng(7)
    rows, per_station = [], {}
    for st in (1, 2, 3):
        means = list(np.round(rng.normal(15, 4, 12 + st), 1))
        per_station[st] = means
        rows += [(st, T(2026, 3, 1) + dt.timedelta(days=i), float(m)) for i, m in enumerate(means)]
    daily = spark.createDataFrame(rows, "station_id bigint, day_utc timestamp_ntz, "
                                        "avg_temp_2m double")
    together = {r.station_id: r for r in fc.train_models(fc.series_frame(daily)).collect()}
    for st, means in per_station.items():
        alone = fc.train_models(fc.series_frame(daily.filter(F.col("station_id") == st))).first()
        assert alone.coef == pytest.approx(together[st].coef)
        m = len(means) - 1
        n_test = int(np.ceil(0.2 * m))
        x = np.arange(m - n_test, dtype=float)
        y = np.array(means[1:m - n_test + 1])
        xc, yc = x - x.mean(), y - y.mean()
        coef = (xc @ yc) / (xc @ xc + 1.0)
        assert together[st].coef == pytest.approx(coef, rel=1e-9)
        assert together[st].intercept == pytest.approx(y.mean() - coef * x.mean(), rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from cumulus.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_hourly")
    target = read_table(spark, sf001, "staged_hourly")
    a = staging.stage_hourly(raw, target).toPandas()
    b = staging.stage_hourly(raw.repartition(7), target.repartition(3)).toPandas()
    key = ["station_id", "ts_utc"]
    assert a.sort_values(key).reset_index(drop=True).equals(
        b.sort_values(key).reset_index(drop=True))


def test_ensure_tables_is_idempotent(spark, scratch):
    store = TableStore(spark, f"{scratch}/ensure")
    assert sorted(store.ensure_tables(schemas.READABLE_BEFORE_FIRST_LOAD)) == [
        "daily", "enriched", "forecast"]
    assert store.read("daily").count() == 0
    assert store.read("forecast").columns == [f.name for f in schemas.FORECAST.fields]
    assert store.ensure_tables(schemas.READABLE_BEFORE_FIRST_LOAD) == []


def test_source_suite(spark):
    df = spark.createDataFrame([(T(2026, 3, 4), 1.0, None)],
                               "ts_utc timestamp_ntz, temperature_2m double, precipitation double")
    got = {r.check_name: r.passed for r in
           quality.run_checks(df, quality.source_suite()).collect()}
    assert got == {"not_null:ts_utc": True, "not_null:temperature_2m": True,
                   "not_null:precipitation": False}


def test_gate_raises_and_semi_join_keeps_passing_series(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, None)], "station_id bigint, t double")
    results = quality.run_checks(df, [quality.NotNull("t")], keys=["station_id"])
    with pytest.raises(quality.CheckFailed):
        quality.gate(results)
    keep = quality.passing_keys(results, ["station_id"])
    assert [r.station_id for r in df.join(keep, "station_id", "left_semi")
            .select("station_id").distinct().collect()] == [1]
    quality.gate(results.filter("station_id = 1"))
