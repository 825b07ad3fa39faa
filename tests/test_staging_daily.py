import os

import pytest
from pyspark.sql import functions as F

from cumulus.operators.quality import ContractError
from cumulus.plans import daily, staging
from cumulus.sources.tables import read_table
from tests.oracle import assert_matches, scale_dir

CASES = [
    (staging.cast_hourly, staging.CAST_HOURLY_SQL),
    (staging.lookback_filter, staging.LOOKBACK_FILTER_SQL),
    (staging.latest_per_key, staging.LATEST_PER_KEY_SQL),
    (staging.upsert_by_key, staging.UPSERT_BY_KEY_SQL),
    (staging.stage_hourly_incremental, staging.INCREMENTAL_REFRESH_SQL),
    (staging.stage_hourly_full_refresh, staging.FULL_REFRESH_SQL),
    (staging.incremental_vs_full_diff, staging.INCREMENTAL_VS_FULL_DIFF_SQL),
    (daily.build_daily_rollup, daily.DAILY_ROLLUP_SQL),
    (daily.rule_labels, daily.RULE_LABELS_SQL),
    (daily.summary_text, daily.SUMMARY_TEXT_SQL),
    (daily.latest_days, daily.LATEST_DAYS_SQL),
    (daily.history_report, daily.HISTORY_REPORT_SQL),
    (daily.label_report, daily.LABEL_REPORT_SQL),
    (daily.check_expression, daily.CHECK_EXPRESSION_SQL),
    (daily.check_row_count, daily.CHECK_ROW_COUNT_SQL),
    (daily.check_recency, daily.CHECK_RECENCY_SQL),
    (daily.daily_test_suite, daily.DAILY_TEST_SUITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    ordered = "ORDER BY" in sql.split(")")[-1]
    assert_matches(job(spark, data_dir), sql, data_dir, ordered=ordered)


DRIFTS = {
    "renamed": lambda df: df.withColumnRenamed("temperature_2m", "temperature"),
    "missing": lambda df: df.drop("wind_speed_10m"),
    "retyped": lambda df: df.withColumn("latitude", F.col("latitude").cast("string")),
}


@pytest.mark.parametrize("drift", DRIFTS)
def test_drifted_inputs_stop_the_write(spark, sf001, tmp_path, drift):
    for name in ("raw_hourly", "staged_hourly"):
        table = DRIFTS[drift](read_table(spark, sf001, name))
        table.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    for job in (staging.stage_hourly_incremental, staging.stage_hourly_full_refresh,
                daily.build_daily_rollup):
        with pytest.raises(ContractError):
            job(spark, str(tmp_path))
