"""Training requests from the load-event stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.tables import TableStore
from cumulus.streaming.common import read_stream, run_available

FIRST_SUCCESS_SQL = """
SELECT DISTINCT station_id, CAST(event_time AS DATE) AS day,
       'training-' || strftime(CAST(event_time AS DATE), '%Y-%m-%d') AS run_key
FROM load_runs WHERE status = 'SUCCESS'"""


REQUESTS = "training_requests"
REQUEST_SCHEMA = "station_id BIGINT, run_key STRING, day DATE, batch BIGINT"


def success_days(events: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """One row per series and UTC day that saw a ``SUCCESS`` event.

    The day is the event-time day, so replays are deterministic.
    """
    day = F.to_date("event_time")
    return (events.filter(F.col("status") == "SUCCESS").select(*keys, day.alias("day")).distinct()
            .withColumn("run_key", F.concat(F.lit("training-"), F.date_format("day", "yyyy-MM-dd"))))


def emit_new_requests(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    """Write the station-days of a micro-batch that no earlier batch requested.

    Only the batch's own days are looked up, however old they are.  Requests are
    partitioned by day and batch, so a replayed batch overwrites its own rows.
    """
    found = success_days(batch)
    days = [r.day for r in found.select("day").distinct().collect()]
    if not days:
        return
    if store.exists(REQUESTS):
        known = store.read(REQUESTS, REQUEST_SCHEMA).filter(
            F.col("day").isin(days) & (F.col("batch") < batch_id))
        found = found.join(known, ["station_id", "day"], "left_anti")
    store.overwrite_partitions(found.withColumn("batch", F.lit(batch_id).cast("bigint")),
                               REQUESTS, ["day", "batch"])


def daily_first_success(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Stream ``load_runs`` and emit one training request per station-day.

    A restart resumes from the checkpoint and emits no pair twice; an event
    counts however late it arrives.  Returns the requests written so far.
    """
    store = store or TableStore.for_job(spark, "daily_first_success")
    writer = read_stream(spark, data_dir, "load_runs").writeStream.foreachBatch(
        lambda batch, batch_id: emit_new_requests(batch, batch_id, store))
    run_available(writer, store.path(f"_checkpoints/{REQUESTS}"))
    if not store.exists(REQUESTS):
        return spark.createDataFrame([], "station_id BIGINT, day DATE, run_key STRING")
    return store.read(REQUESTS, REQUEST_SCHEMA).select("station_id", "day", "run_key")
