"""The raw version log: an existing table plus the loads this library appends.

Appended rows carry two lineage columns beyond the raw schema, ``fetch_id``
and ``pos``, and the ``ingest_batch`` that wrote them.  A batch written again
replaces what it had written, so a replay duplicates nothing.  Readers that use
the declared raw schema see the plain raw columns.

Which fetches are in the log is kept in an index by fetch date, so finding the
known ones among new fetches reads a few dates of it and no appended row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.schemas import RAW_HOURLY, with_fields
from cumulus.sources.tables import TableStore

RAW_COLUMNS = [f.name for f in RAW_HOURLY.fields]
APPENDED = "raw_hourly"

# Stored shapes of the appended rows and of the per-batch high-water marks.
APPENDED_SCHEMA = with_fields(RAW_HOURLY, "fetch_id BIGINT, pos INT, ingest_batch BIGINT")
HIGH_SCHEMA = "high BIGINT, ingest_batch BIGINT"

FETCHES = "ingested_fetches"
FETCH_SCHEMA = "fetch_id BIGINT, load_id BIGINT"


class RawLog:
    def __init__(self, base: DataFrame, store: TableStore, name: str = APPENDED):
        self.base = base.select(*RAW_COLUMNS)
        self.store = store
        self.name = name

    def appended(self, with_lineage: bool = False) -> DataFrame | None:
        if not self.store.exists(self.name):
            return None
        df = self.store.read(self.name, APPENDED_SCHEMA)
        return df if with_lineage else df.select(*RAW_COLUMNS)

    def read(self) -> DataFrame:
        """The whole log: base rows and appended rows."""
        extra = self.appended()
        return self.base if extra is None else self.base.unionByName(extra)

    def base_max_load_id(self) -> int:
        """The largest load id of the base table (0 when empty).

        Scanned once; the value is kept in the store for later runs.
        """
        if not self.store.exists("load_id_floor"):
            floor = self.base.agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("floor"))
            self.store.replace(floor, "load_id_floor")
        return int(self.store.read("load_id_floor").first()["floor"])

    def max_load_id(self) -> int:
        """The largest load id in the log (0 when empty).

        Appended batches record their own maximum, so this reads two tiny
        tables instead of the whole log.
        """
        top = self.base_max_load_id()
        if self.store.exists("load_id_high"):
            high = self.store.read("load_id_high", HIGH_SCHEMA).agg(F.max("high")).first()[0]
            top = max(top, int(high)) if high is not None else top
        return top

    def unknown(self, fetches: DataFrame) -> DataFrame:
        """The rows of ``fetches`` (with ``fetch_id, fetched_at``) that the log lacks."""
        if not self.store.exists(FETCHES):
            return fetches
        dates = [r[0] for r in fetches.select(F.to_date("fetched_at")).distinct().collect()]
        known = self.store.read(FETCHES, FETCH_SCHEMA, dates)
        return fetches.join(known.select("fetch_id"), "fetch_id", "left_anti")

    def number(self, fetches: DataFrame) -> DataFrame:
        """``fetch_id, load_id``: a new load id for each fetch, entered in the index.

        Ids rise with ``fetched_at``, then ``fetch_id``, above all ids of the log.
        They come from a distributed sort: partitions are ordered ranges, so
        ``monotonically_increasing_id`` grows with the sort order without moving
        every fetch into one task.  They are stored before they are split by date,
        so a retried task cannot renumber loads.
        """
        ordered = fetches.select("fetch_id", "fetched_at").orderBy("fetched_at", "fetch_id")
        ids = self.store.stage(ordered.select(
            "fetch_id", (F.lit(self.max_load_id() + 1) + F.monotonically_increasing_id())
            .alias("load_id"), F.to_date("fetched_at").alias("fetch_date")), "load_ids")
        self.store.put_dates(ids, FETCHES, "fetch_date", add=True)
        return ids.select("fetch_id", "load_id")

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write ``rows`` as ingest batch ``batch``; a replay replaces them."""
        lineage = [c for c in ("fetch_id", "pos") if c in rows.columns]
        out = rows.select(*RAW_COLUMNS, *lineage).withColumn(
            "ingest_batch", F.lit(int(batch)).cast("bigint"))
        with self.store.change():
            written = self.store.append(out, self.name, part=str(batch))
            high = written.agg(F.max("load_id").alias("high")).withColumn(
                "ingest_batch", F.lit(int(batch)).cast("bigint"))
            self.store.append(high.filter(F.col("high").isNotNull()), "load_id_high", part=str(batch))
        return written
