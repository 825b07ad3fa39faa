"""Replacing bad staged readings by the newest good version in the raw log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.quality import STAGED_RANGES
from cumulus.operators.sizing import broadcast_if_small
from cumulus.schemas import MEASURES

HOUR = ["station_id", "ts_utc"]
BOUNDS = {c: (lo, hi) for c, lo, hi in STAGED_RANGES if c in MEASURES}


def is_good(measure: str) -> Column:
    """Whether a reading is there and within the bounds of the staging tests."""
    return F.coalesce(F.col(measure).between(*BOUNDS[measure]), F.lit(False))


def bad_hours(staged: DataFrame) -> DataFrame:
    """The staged rows with at least one measure that is not good."""
    bad = F.lit(False)
    for measure in BOUNDS:
        bad = bad | ~is_good(measure)
    return staged.filter(bad)


def find_repairs(bad: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per reading of the stored ``bad`` hours that is not good, with its replacement.

    Each measure takes the newest version in which it is good itself; ``new_value`` is
    null where the log has none.  Only versions of bad hours are grouped.
    """
    version = F.struct("load_id", "row_id")
    newest = (raw.join(broadcast_if_small(bad.select(*HOUR)), HOUR, "left_semi")
              .groupBy(*HOUR).agg(*[
                  F.max_by(F.struct(F.col(m).cast("double").alias("value"), "load_id"),
                           F.when(is_good(m), version)).alias(f"good_{m}") for m in BOUNDS]))
    readings = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("old_value"),
                 F.col(f"good_{m}.value").alias("new_value"),
                 F.col(f"good_{m}.load_id").alias("source_load_id"), (~is_good(m)).alias("is_bad"))
        for m in BOUNDS])
    return (bad.join(newest, HOUR, "left").select(*HOUR, F.inline(readings))
            .filter("is_bad").drop("is_bad"))


def apply_repairs(staged: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows of ``staged`` whose values ``repairs`` change, repaired."""
    fixes = (repairs.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).groupBy(*HOUR)
             .agg(F.map_from_entries(F.collect_list(F.struct("measure", "new_value"))).alias("fixes")))
    values = {m: F.when(F.map_contains_key("fixes", m), F.col("fixes")[m]).otherwise(F.col(m))
              for m in BOUNDS}
    return staged.join(fixes, HOUR).withColumns(values).select(*staged.columns)
