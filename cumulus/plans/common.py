"""Helpers shared by the job functions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.quality import CheckFailed, enforce_contract
from cumulus.schemas import TABLES
from cumulus.sources.tables import TableStore, read_table, table_path

log = logging.getLogger("cumulus")


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def record_checks(store: TableStore, name: str, results: DataFrame,
                  blocking: bool = False) -> DataFrame:
    """Persist check results next to the job's tables and report failures.

    The results table is small (one row per check and series).  With
    ``blocking`` a failed check raises after the results are stored, so a
    failed gate stays visible.
    """
    stored = store.replace(results, name)
    failed = stored.filter(~F.col("passed")).select("check_name").distinct().limit(50).collect()
    if failed:
        names = ", ".join(sorted(r["check_name"] for r in failed))
        if blocking:
            raise CheckFailed(f"{name}: failed checks: {names}")
        log.warning("%s: failed checks: %s", name, names)
    return stored


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table for a job that writes, refused if its stored columns drifted.

    Reading with the declared schema would fill a renamed column with nulls, so
    the names and types in the files are compared first.  Extra columns are
    ignored.
    """
    stored = spark.read.parquet(table_path(data_dir, name))
    declared = TABLES[name]
    enforce_contract(stored.select(*[c for c in declared.names if c in stored.columns]), declared)
    return read_table(spark, data_dir, name)
