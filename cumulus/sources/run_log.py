"""Run history: one row per (run, series, parameter or metric)."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.tables import TableStore

log = logging.getLogger("cumulus")

RUN_LOG_COLUMNS = ["run_id", "station_id", "kind", "name", "text_value", "num_value"]


def new_run_id() -> str:
    return uuid.uuid4().hex


def model_run_rows(models: DataFrame, run_id: str, keys: Sequence[str] = ("station_id",),
                   alpha: float = 1.0) -> DataFrame:
    """Unpivot model rows into run-history rows.

    Parameters ``strategy``, ``trained``, ``required_days``; metric
    ``available_days``; metric ``mae`` when scored.  Trained models add
    parameters ``model``, ``alpha`` and ``horizon_days``; untrained ones add
    metric ``fallback_temp``.  Parameters carry text, metrics numbers.
    """
    trained = F.col("trained")

    def param(name: str, value: Column, when: Column | None = None):
        return F.struct(F.lit("param").alias("kind"), F.lit(name).alias("name"),
                        value.cast("string").alias("text_value"),
                        F.lit(None).cast("double").alias("num_value"),
                        (when if when is not None else F.lit(True)).alias("_keep"))

    def metric(name: str, value: Column, when: Column | None = None):
        return F.struct(F.lit("metric").alias("kind"), F.lit(name).alias("name"),
                        F.lit(None).cast("string").alias("text_value"),
                        value.cast("double").alias("num_value"),
                        (when if when is not None else F.lit(True)).alias("_keep"))

    entries = F.array(
        param("strategy", F.col("strategy")),
        param("trained", F.when(trained, "true").otherwise("false")),
        param("required_days", F.col("required_days")),
        metric("available_days", F.col("available_days")),
        metric("mae", F.col("mae"), F.col("mae").isNotNull()),
        param("model", F.lit("Ridge"), trained),
        param("alpha", F.lit(repr(float(alpha))), trained),
        param("horizon_days", F.col("horizon_days"), trained),
        metric("fallback_temp", F.col("baseline_temp"), ~trained),
    )
    return (models.select(*keys, F.inline(entries))
            .filter("_keep")
            .select(F.lit(run_id).alias("run_id"), *keys, "kind", "name", "text_value",
                    "num_value"))


def forecast_run_rows(forecast: DataFrame, run_id: str,
                      keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """The forecast run's row count per series as a run-history metric."""
    return (forecast.groupBy(*keys).agg(F.count("*").cast("double").alias("num_value"))
            .select(F.lit(run_id).alias("run_id"), *keys, F.lit("metric").alias("kind"),
                    F.lit("forecast_rows").alias("name"),
                    F.lit(None).cast("string").alias("text_value"), "num_value"))


def log_runs(store: TableStore, rows: DataFrame, table: str = "run_history") -> bool:
    """Append run-history rows.  A failure is logged and never raised, so
    losing history cannot fail training."""
    try:
        store.append(rows, table)
        return True
    except Exception as exc:
        log.warning("run history not recorded: %s", exc)
        return False

