"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cumulus import schemas
from cumulus.session import apply_session_conf

FILES_PER_BATCH = 1_000      # so that a first run does not take a whole log at once


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the table ``name``.

    The file source watches directories; a pattern lets it watch a table
    stored as one file as well as a table stored as a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream a stored table with its declared schema, some files at a time."""
    apply_session_conf(spark)
    return (spark.readStream.schema(schemas.TABLES[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(table_glob(data_dir, name)))


def run_available(writer: DataStreamWriter, checkpoint: str, continuous: bool = False,
                  interval: str = "1 minute"):
    """Start a query with a checkpoint.

    By default it processes everything available and stops (a scheduled
    catch-up run); with ``continuous`` it keeps polling every ``interval``
    and the caller owns the returned handle.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
