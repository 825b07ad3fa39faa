"""Per-load quality of the raw log, kept current as loads arrive.

The stream tells which loads changed; each micro-batch recomputes those
loads' totals from the raw table itself, deduplicated, so a repeat that
arrives in a later micro-batch is still counted once.  No per-row state is
kept (raw rows carry no event time to bound such state by), and the read
of the raw table is bounded below by the batch's smallest load id as a
literal, so Parquet statistics skip files of older loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators.loads import per_load_quality
from cumulus.operators.sizing import broadcast_if_small
from cumulus.sources.tables import TableStore, read_table
from cumulus.streaming.common import read_stream, run_available

QUALITY_COLUMNS = ["load_id", "rows", "stations", "first_hour", "last_hour",
                   "null_temperature", "out_of_range", "passed"]

QUALITY_SCHEMA = ("load_id BIGINT, rows BIGINT, stations BIGINT, first_hour TIMESTAMP_NTZ, "
                  "last_hour TIMESTAMP_NTZ, null_temperature BIGINT, out_of_range BIGINT, "
                  "passed BOOLEAN")


def refresh_loads(batch: DataFrame, batch_id: int, raw: DataFrame, store: TableStore) -> None:
    """Recompute the quality of the loads named in ``batch`` from ``raw``.

    The result is written as partition ``batch_id`` of the update log, so a
    replayed batch overwrites its own output.
    """
    touched = store.stage(batch.select("load_id").distinct(), "touched_loads")
    lowest, highest = touched.agg(F.min("load_id"), F.max("load_id")).first()
    if lowest is None:
        return
    rows = (raw.filter(F.col("load_id").between(lowest, highest))
            .join(broadcast_if_small(touched), "load_id", "left_semi"))
    quality = per_load_quality(rows).withColumn("batch_id", F.lit(batch_id))
    store.overwrite_partitions(quality, "load_quality_updates", ["batch_id"])


def current_quality(updates: DataFrame) -> DataFrame:
    """The newest update of each load."""
    w = Window.partitionBy("load_id").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select(*QUALITY_COLUMNS))


def stream_load_quality(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Check each raw load as it arrives and report its quality.

    The checkpoint records which raw files were processed, so a restart
    resumes without reprocessing them; recomputing a load from the table
    makes a repeated notification harmless.  Returns the newest result of
    every load seen.
    """
    store = store or TableStore.for_job(spark, "stream_load_quality")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Read here, so that the raw log's newest files are listed.
        refresh_loads(batch, batch_id, read_table(spark, data_dir, "raw_hourly"), store)

    loads = read_stream(spark, data_dir, "raw_hourly").select("load_id")
    run_available(loads.writeStream.foreachBatch(write), store.path("_checkpoints/load_quality"))
    if not store.exists("load_quality_updates"):
        return spark.createDataFrame([], QUALITY_SCHEMA)
    return current_quality(store.read("load_quality_updates",
                                      QUALITY_SCHEMA.replace("passed BOOLEAN",
                                                             "passed BOOLEAN, batch_id BIGINT")))
