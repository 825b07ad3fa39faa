from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cumulus.operators import forecast as fc
from cumulus.plans import forecast
from tests.oracle import assert_matches, scale_dir

CASES = [
    (forecast.daily_series, forecast.DAILY_SERIES_SQL),
    (forecast.series_extent, forecast.SERIES_EXTENT_SQL),
    (forecast.make_supervised, forecast.MAKE_SUPERVISED_SQL),
    (forecast.chronological_split, forecast.CHRONOLOGICAL_SPLIT_SQL),
    (forecast.recent_baseline, forecast.RECENT_BASELINE_SQL),
    (forecast.fit_ridge, forecast.FIT_RIDGE_SQL),
    (forecast.holdout_mae, forecast.HOLDOUT_MAE_SQL),
    (forecast.train_forecast_models, forecast.TRAIN_FORECAST_MODELS_SQL),
    (forecast.mae_gate, forecast.MAE_GATE_SQL),
    (forecast.forecast_next_7d, forecast.FORECAST_NEXT_7D_SQL),
    (forecast.forecast_aligned, forecast.FORECAST_ALIGNED_SQL),
    (forecast.forecast_report, forecast.FORECAST_REPORT_SQL),
    (forecast.train_and_forecast_gated, forecast.TRAIN_AND_FORECAST_GATED_SQL),
    (forecast.rolling_origin_backtest, forecast.ROLLING_ORIGIN_BACKTEST_SQL),
    (forecast.forecast_error_by_lead, forecast.FORECAST_ERROR_BY_LEAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    ordered = sql.rstrip().split("\n")[-1].startswith("ORDER BY")
    assert_matches(job(spark, data_dir), sql, data_dir, ordered=ordered)


def _daily(spark, means, station=1):
    rows = [(station, f"2026-03-{i + 1:02d} 00:00:00", None if m is None else float(m))
            for i, m in enumerate(means)]
    return (spark.createDataFrame(rows, "station_id bigint, d string, avg_temp_2m double")
            .select("station_id", F.col("d").cast("timestamp_ntz").alias("day_utc"),
                    "avg_temp_2m"))


# Daily means, then exact coef, intercept, mae and first forecast.
EXACT = [
    ([10, 12, 14, 16, 18], Fraction(4, 3), Fraction(38, 3), Fraction(4, 3), Fraction(58, 3)),
    (list(range(10, 21)), Fraction(42, 43), Fraction(953, 86), Fraction(5, 43),
     Fraction(1877, 86)),
    ([10, 10, 10, 10, 13], Fraction(0), Fraction(10), Fraction(3), Fraction(10)),
    ([10, 10, 10, 10, 20], Fraction(0), Fraction(10), Fraction(10), Fraction(10)),
]


@pytest.mark.parametrize("means,coef,intercept,mae,first", EXACT)
def test_exact_trend_values(spark, means, coef, intercept, mae, first):
    frame = fc.series_frame(_daily(spark, means))
    model = fc.train_models(frame).first()
    assert model.trained and model.strategy == "ridge_linear"
    assert model.coef == pytest.approx(float(coef), abs=1e-9)
    assert model.intercept == pytest.approx(float(intercept), abs=1e-9)
    assert model.mae == pytest.approx(float(mae), abs=1e-9)
    rows = fc.forecast(fc.train_models(frame), fc.series_extent(frame)).orderBy("step").collect()
    assert len(rows) == 7
    assert rows[0].pred_avg_temp_2m == pytest.approx(float(first), abs=1e-9)
    assert rows[1].pred_avg_temp_2m - rows[0].pred_avg_temp_2m == pytest.approx(float(coef))
    gate = fc.mae_gate(fc.train_models(frame)).first()
    assert gate.passed == (mae <= 3)


def test_fallback_for_short_history(spark):
    frame = fc.series_frame(_daily(spark, [10, 12, 14, 19]))
    model = fc.train_models(frame).first()
    assert not model.trained and model.strategy == "naive_recent_average"
    assert model.baseline_temp == pytest.approx(15.0)
    assert model.mae is None and model.trained_points == 0
    assert fc.mae_gate(fc.train_models(frame)).first().status == "skipped"


@pytest.mark.parametrize("means,expected", [([None], 20.0), ([10, 14], 14.0),
                                            ([10, 12, 14, 19], 15.0)])
def test_recent_baseline(spark, means, expected):
    got = fc.recent_baseline(fc.series_frame(_daily(spark, means))).first()
    assert got.baseline_temp == pytest.approx(expected)


def test_required_days_below_three_is_rejected(spark):
    with pytest.raises(ValueError):
        fc.train_models(fc.series_frame(_daily(spark, [1, 2, 3])), required_days=2)


def test_log_model_runs_rows(spark, sf001):
    rows = forecast.log_model_runs(spark, sf001).collect()
    models = {m.station_id: m for m in forecast.train_forecast_models(spark, sf001).collect()}
    assert len({r.run_id for r in rows}) == 1
    by_station = {}
    for r in rows:
        by_station.setdefault(r.station_id, {})[r.name] = r
    for station, m in models.items():
        names = by_station[station]
        expected = {"strategy", "trained", "required_days", "available_days"}
        expected |= {"mae"} if m.mae is not None else set()
        expected |= {"model", "alpha", "horizon_days"} if m.trained else {"fallback_temp"}
        assert set(names) == expected
        assert names["trained"].text_value == ("true" if m.trained else "false")
        assert names["required_days"].text_value == "5"
        assert names["available_days"].num_value == m.available_days
        assert names["strategy"].kind == "param" and names["available_days"].kind == "metric"
        if m.trained:
            assert (names["model"].text_value, names["alpha"].text_value,
                    names["horizon_days"].text_value) == ("Ridge", "1.0", "1")
