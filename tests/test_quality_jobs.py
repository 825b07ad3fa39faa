import pytest

from cumulus.plans import daily, quality
from tests.oracle import assert_matches, scale_dir

CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_range, quality.CHECK_RANGE_SQL),
    (quality.source_freshness, quality.SOURCE_FRESHNESS_SQL),
    (quality.staging_freshness, quality.STAGING_FRESHNESS_SQL),
    (quality.raw_quality_gate, quality.RAW_QUALITY_GATE_SQL),
    (quality.staging_test_suite, quality.STAGING_TEST_SUITE_SQL),
    (quality.per_load_quality_report, quality.PER_LOAD_QUALITY_SQL),
    (quality.load_outcomes, quality.LOAD_OUTCOMES_SQL),
    (quality.station_day_coverage, quality.STATION_DAY_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_enforce_contract_flags_raw_drift(spark, sf001):
    rows = {(r.table_name, r.column_name): r.status
            for r in quality.enforce_contract(spark, sf001).collect()}
    assert all(s == "ok" for (t, _), s in rows.items() if t == "staged_hourly")
    assert rows[("raw_hourly", "row_id")] == "extra"
    assert rows[("raw_hourly", "load_id")] == "extra"
    assert rows[("raw_hourly", "relative_humidity_2m")] == "type_mismatch"
    assert rows[("raw_hourly", "temperature_2m")] == "ok"


def test_daily_suite_has_seventeen_tests(spark, sf001):
    names = [r.check_name for r in daily.daily_test_suite(spark, sf001).collect()]
    assert len(names) == 17 and len(set(names)) == 17
