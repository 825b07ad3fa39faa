"""Jobs that continue from the tables of earlier runs."""

import pytest
from pyspark.sql import functions as F

from cumulus.operators import quality as checks
from cumulus.operators.rollup import daily_rollup
from cumulus.plans import daily, enrich, forecast, ingest, quality
from cumulus.schemas import REPLIES
from cumulus.sources.dated import daily_table, staged_table
from cumulus.sources.raw_log import RawLog
from cumulus.sources.tables import TableStore, read_table
from cumulus.sources.versions import ConflictError
from tests.oracle import assert_matches, duck, scale_dir

CASES = [
    (quality.source_test_suite, quality.SOURCE_TEST_SUITE_SQL),
    (enrich.label_history, enrich.LABEL_HISTORY_SQL),
    (enrich.labelling_token_use, enrich.LABELLING_TOKEN_USE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0


def _rows(table):
    return sorted(map(repr, table.read().collect()))


def test_runs_continue_from_each_other_and_repeat_safely(spark, sf001, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    runs = sorted(ingest.scheduled_refresh_runs(spark, sf001, store).collect())
    fetches = duck(sf001).execute(f"""
        SELECT received_at::DATE AS run_day, count(DISTINCT fetch_id) FILTER (WHERE usable)
        FROM ({ingest.PARSE_PAYLOADS_SQL}) JOIN payloads USING (fetch_id) GROUP BY 1 ORDER BY 1"""
                                  ).fetchall()
    assert [(r.run_day, r.new_fetches) for r in runs] == fetches
    assert runs[-1].staged_rows == staged_table(store).read().count()
    assert runs[-1].daily_rows == daily_table(store).read().count()
    growth = runs[-1].staged_rows - read_table(spark, sf001, "staged_hourly").count()
    assert 0 < growth <= sum(r.changed_hours for r in runs)

    tables = _rows(staged_table(store)), _rows(daily_table(store))
    assert sorted(ingest.scheduled_refresh_runs(spark, sf001, store).collect()) == runs
    assert (_rows(staged_table(store)), _rows(daily_table(store))) == tables
    assert ingest.hourly_ingest(spark, sf001, store).isEmpty()


def _warmer(store, n, value):
    """Some staged rows with another temperature, stored."""
    rows = staged_table(store).read().orderBy("station_id", "ts_utc").limit(n)
    return store.stage(rows.withColumn("temperature_2m", F.lit(value)), "rows")


def test_a_run_that_dies_changes_nothing_and_never_comes_back(spark, sf001, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    staged_table(store).fill(read_table(spark, sf001, "staged_hourly"))
    before = _rows(staged_table(store))
    with pytest.raises(ZeroDivisionError), store.change():
        staged_table(store).upsert(_warmer(store, 5, 1.0))
        assert _rows(staged_table(TableStore(spark, store.root))) == before
        assert _rows(staged_table(store)) != before
        1 / 0
    assert _rows(staged_table(store)) == before

    again = TableStore(spark, store.root)                  # the restarted run
    staged_table(again).upsert(_warmer(again, 5, 2.0))
    staged_table(again).upsert(repaired := _warmer(again, 1, 3.0))
    log = RawLog(read_table(spark, sf001, "raw_hourly").limit(0), again)
    assert ingest.refresh_staging(log.read(), again).isEmpty()        # without new loads
    assert staged_table(again).read().intersect(repaired).count() == 1
    assert staged_table(again).read().filter("temperature_2m = 1.0").intersect(
        staged_table(store).read().filter("temperature_2m = 1.0")).count() == \
        sum("temperature_2m=1.0," in row for row in before)


def test_tables_switch_together(spark, tmp_path):
    store, reader = (TableStore(spark, f"{tmp_path}/tables") for _ in range(2))
    one = spark.range(1)
    with store.change():
        store.replace(one, "a")
        store.append(one, "b")
        assert not reader.exists("a") and not reader.exists("b")
    store.append(one, "b")
    assert reader.read("a").count() == 1 and reader.read("b").count() == 2
    store.append(spark.range(5), "b", part="x")
    store.append(spark.range(3), "b", part="x")            # a replay
    assert reader.read("b").count() == 5
    assert len(store.superseded()) == 1
    with pytest.raises(ConflictError), store.change():
        store.replace(one, "c")
        reader.replace(one, "d")
    assert reader.exists("d") and not reader.exists("c")


def test_checks_of_changed_dates_add_up_to_a_full_check(spark, odd, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    suite = checks.staging_suite()

    def compare(table, rules, dates):
        assert sorted(map(repr, table.check(rules, dates).collect())) == sorted(
            map(repr, checks.run_checks(table.read(), rules).collect()))

    staged_table(store).fill(read_table(spark, odd, "staged_hourly"))
    compare(staged_table(store), suite, [])
    delta = store.stage(staged_table(store).read().limit(40).withColumn(
        "temperature_2m", F.lit(99.0)), "rows")
    compare(staged_table(store), suite, staged_table(store).upsert(delta))
    assert staged_table(store).row_count() == staged_table(store).read().count()
    daily_table(store).fill(daily_rollup(staged_table(store).read()))
    for as_of in ("2026-03-20 12:00:00", "2026-03-28 12:00:00", "2030-01-01 00:00:00"):
        compare(daily_table(store), checks.daily_suite(as_of), [])


def test_refreshed_data_reaches_models_forecasts_and_reports(spark, sf001, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    daily.ensure_tables(spark, sf001, store)
    given = forecast.train_and_forecast_gated(spark, sf001, store).collect()
    ingest.hourly_refresh_end_to_end(spark, sf001, store=store)
    renewed = forecast.train_and_forecast_gated(spark, sf001, store).collect()
    assert sorted(renewed) != sorted(given)
    days = daily_table(store).read()
    last = {r.station_id: r.last for r in days.filter("avg_temp_2m is not null").groupBy(
        "station_id").agg(F.max("day_utc").alias("last")).collect()}
    first_step = {r.station_id: r.forecast_day_utc for r in renewed if r.step == 1}
    assert all((day - last[s]).days == 1 for s, day in first_step.items()) and first_step
    assert daily.history_report(spark, sf001, store).count() == days.count()
    enriched = enrich.enrich_from_stored_replies(spark, sf001, store)
    same = [enriched.station_id == days.station_id,
            enriched.day_utc == F.date_format(days.day_utc, "yyyy-MM-dd")]
    assert enriched.join(days, same).filter(
        ~enriched.avg_temp_2m.eqNullSafe(days.avg_temp_2m)).isEmpty()


def test_run_history_grows(spark, sf001, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    first = forecast.log_model_runs(spark, sf001, store).count()
    assert forecast.log_model_runs(spark, sf001, store).count() == 2 * first > 0


def test_new_replies_extend_the_label_history(spark, sf001, tmp_path):
    replies = read_table(spark, sf001, "replies")
    half = F.col("request_id") % 2 == 0
    replies.filter(half).write.parquet(f"{tmp_path}/replies.parquet")
    store = TableStore(spark, f"{tmp_path}/tables")
    enrich.label_history(spark, str(tmp_path), store)
    both = enrich.label_history(spark, sf001, store)
    assert_matches(both, enrich.LABEL_HISTORY_SQL, sf001)


def test_token_counts_that_are_no_whole_numbers_are_unknown(spark, tmp_path):
    # Reply bodies made up for this test.
    bodies = ['{"usage": {"prompt_tokens": 5, "completion_tokens": 2}}', "[]", "no json",
              '{"usage": {"prompt_tokens": 5.0, "completion_tokens": 2}}', '{"usage": 3}',
              '{"usage": {"prompt_tokens": -1, "completion_tokens": "2"}}']
    day = duck("").execute("SELECT TIMESTAMPTZ '2026-03-01 12:00:00+00'").fetchone()[0]
    rows = [(i, 1, day, "m", ["2026-02-28"], 200, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, REPLIES).write.parquet(f"{tmp_path}/replies.parquet")
    row = enrich.labelling_token_use(spark, str(tmp_path)).first()
    assert (row.requests, row.accepted, row.prompt_tokens, row.completion_tokens,
            row.rejected_tokens, row.unknown_usage) == (6, 0, 5, 4, 9, 5)


def test_missing_tables_are_created_once(spark, sf001, tmp_path):
    out = daily.ensure_tables(spark, sf001).collect()
    assert {(r.table_name, r.created) for r in out} == {
        ("daily", False), ("forecast", True), ("enriched", True)}
    assert all((r.row_count > 0) == (r.table_name == "daily") for r in out)
    store = TableStore(spark, f"{tmp_path}/tables")
    assert all(r.created for r in daily.ensure_tables(spark, sf001, store).collect())
    assert not any(r.created for r in daily.ensure_tables(spark, sf001, store).collect())
