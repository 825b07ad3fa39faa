"""Jobs over late backfills and the load history, against brute-force SQL."""

import pytest

from cumulus.plans import backfills, history
from cumulus.sources.dated import daily_table, staged_table
from cumulus.sources.tables import TableStore
from tests.oracle import assert_matches, scale_dir

CASES = [
    (backfills.backfill_impact, backfills.BACKFILL_IMPACT_SQL),
    (backfills.apply_late_backfills, backfills.APPLY_LATE_BACKFILLS_SQL),
    (history.training_run_history, history.TRAINING_RUN_HISTORY_SQL),
    (history.forecast_benchmark, history.FORECAST_BENCHMARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    assert assert_matches(job(spark, data_dir), sql, data_dir) > 0


def _content(store):
    return [sorted(map(repr, table(store).read().collect())) for table in (staged_table, daily_table)]


def test_applying_backfills_twice_changes_nothing_more(spark, sf001, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    first = backfills.apply_late_backfills(spark, sf001, store).collect()
    tables, models = _content(store), store.read("models").count()
    again = backfills.apply_late_backfills(spark, sf001, store).collect()
    assert {r.old_avg_temp_2m for r in again} == {r.avg_temp_2m for r in first}
    assert _content(store) == tables and store.read("models").count() == models > 0


def test_replaying_the_history_adds_no_run_twice(spark, sf001, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    rows = history.training_run_history(spark, sf001, store).count()
    assert history.training_run_history(spark, sf001, store).count() == rows
