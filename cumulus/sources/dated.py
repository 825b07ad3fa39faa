"""Stored tables whose updates rewrite only the UTC dates they touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.operators.quality import check_measures, measured_results
from cumulus.schemas import DAILY, STAGED_HOURLY
from cumulus.sources.tables import TableStore

DATE = "utc_date"


class DatedTable:
    """A table of a store, and what its checks count per date.

    The counts are added up when the whole table is judged, so an update tests only
    the dates that it rewrote.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType, time_col: str,
                 keys: Sequence[str] = ("station_id",)):
        self.store, self.name, self.schema, self.time_col = store, name, schema, time_col
        self.keys = [*keys, time_col]

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, F.to_date(self.time_col).alias(DATE))

    def is_filled(self) -> bool:
        """Whether the table has dates; one made empty for its readers has none."""
        return any(self.store.versions.tables().get(self.name, {}))

    def fill(self, df: DataFrame) -> None:
        """Write the table's first content."""
        with self.store.change():
            self.store.versions.set(self.name, {})
            self.store.put_dates(self._dated(df), self.name, DATE)

    def read(self, dates: list | None = None) -> DataFrame:
        """The whole table, or only its rows of ``dates``."""
        return self.store.read(self.name, self.schema, dates)

    def dates_of(self, rows: DataFrame) -> list:
        """The dates of ``rows``, few enough to choose files by."""
        return [r[0] for r in rows.select(F.to_date(self.time_col)).distinct().collect()]

    def upsert(self, rows: DataFrame) -> list[str]:
        """Put stored ``rows`` in the place of those with the same key.

        Returns the dates rewritten.
        """
        old = self.read(self.dates_of(rows)).join(rows.select(*self.keys), self.keys, "left_anti")
        return self.store.put_dates(
            self._dated(old.unionByName(rows.select(*self.schema.names))), self.name, DATE)

    def check(self, rules: Sequence, changed: list[str]) -> DataFrame:
        """Results of ``rules`` over the whole table, counting only ``changed`` dates anew.

        Dates that were never counted are counted too.
        """
        name = f"{self.name}_measures"
        dates = set(self.store.versions.tables().get(self.name, {}))

        def measured(these: list[str]) -> DataFrame:
            rows = self._dated(self.read(these)).withColumn(DATE, F.col(DATE).cast("string"))
            return check_measures(rows, rules, DATE)

        measures, left = None, sorted(dates)
        if self.store.exists(name):
            known = self.store.read(name).filter(~F.col(DATE).isin(list(changed)))
            left = sorted(dates - {r[0] for r in known.select(DATE).collect()})
            new = measured(left)
            if new.columns == known.columns:        # counted for the same rules
                measures = known.unionByName(new)
        if measures is None:
            measures = measured(sorted(dates))
        return measured_results(self.store.replace(measures, name), rules)

    def row_count(self) -> int:
        """Rows of the table when it was last checked."""
        return self.store.read(f"{self.name}_measures").agg(
            F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]


def staged_table(store: TableStore) -> DatedTable:
    return DatedTable(store, "staged_hourly", STAGED_HOURLY, "ts_utc")


def daily_table(store: TableStore) -> DatedTable:
    return DatedTable(store, "daily", DAILY, "day_utc")


def latest_hours(store: TableStore) -> DataFrame:
    """Each station's latest staged hour, from the table that refreshes keep of them."""
    if store.exists("latest_hours"):
        return store.read("latest_hours")
    return staged_table(store).read().groupBy("station_id").agg(F.max("ts_utc").alias("ts_utc"))


def keep_latest_hours(store: TableStore, changed: DataFrame) -> None:
    """Raise the latest hours by ``changed`` ones; staging never loses an hour."""
    hours = latest_hours(store).unionByName(changed.select("station_id", "ts_utc"))
    store.replace(hours.groupBy("station_id").agg(F.max("ts_utc").alias("ts_utc")), "latest_hours")
