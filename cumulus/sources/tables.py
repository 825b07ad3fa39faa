"""Reading stored tables and writing job tables.

Every input table is read with its declared schema.  Job outputs go to a
:class:`TableStore`, a folder of Parquet tables in the shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cumulus import schemas
from cumulus.session import apply_session_conf, job_dir
from cumulus.sources.versions import Versions


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table of ``data_dir`` with its declared schema.

    Also pins the session settings results depend on (UTC, ANSI), since
    UTC days and hours are computed from ``timestamp`` columns.
    """
    apply_session_conf(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """A projected scan; only ``columns`` reach the Parquet reader."""
    df = read_table(spark, data_dir, name)
    return df.select(*columns) if columns else df


def _rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file into every partition it holds.  The
    rebalance hint lets adaptive execution split a partition value that is
    too large and merge small ones, so files stay few and evenly sized.
    """
    return df.hint("rebalance", *partition_by)


class TableStore:
    """A folder of Parquet tables that one job, or every run of it, works on.

    ``replace``, ``append`` and ``put_dates`` write new folders and switch the
    table to them (:mod:`cumulus.sources.versions`); inside ``with store.change():``
    all tables switch together.  ``overwrite_partitions`` rewrites partitions in
    place, which is how streams replay a batch.  Writes read back from storage, so
    later steps start from the stored files, not from a recomputed plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = Versions(spark, self.root)
        self.change = self.versions.change
        self._made: set[str] = set()

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "TableStore":
        return cls(spark, job_dir(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table has a version, or its folder or file exists."""
        return name in self.versions.tables() or self.versions.exists(name)

    def read(self, name: str, schema: StructType | str | None = None,
             dates: Iterable[object] | None = None) -> DataFrame:
        """Read a stored table; pass ``schema`` (partition columns included)
        for partitioned tables, which may hold no data files yet.

        ``dates`` reads only those dates of a table written with :meth:`put_dates`.
        """
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        parts = self.versions.tables().get(name)
        if parts is None:
            return reader.parquet(self.path(name))
        if dates is not None:
            wanted = set(map(str, dates))
            parts = {part: folder for part, folder in parts.items() if part.split("/")[0] in wanted}
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*map(self.path, parts.values()))

    def _write(self, df: DataFrame, name: str, by: str | None = None) -> str:
        """Write ``df`` to a new folder and return the folder's name."""
        folder = f"_data/{name}/{uuid.uuid4().hex}"
        writer = _rebalanced(df, [by]).write.partitionBy(by) if by else df.write
        writer.parquet(self.path(folder))
        return folder

    def replace(self, df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Put ``df`` in the place of the whole table.

        With ``partition_by`` the table is written in place, for
        :meth:`overwrite_partitions` to go on with.
        """
        if not partition_by:
            self.versions.set(name, {"": self._write(df, name)})
            return self.read(name, df.schema)
        (_rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by)
         .option("partitionOverwriteMode", "static").parquet(self.path(name)))
        # A partitioned write of an empty frame leaves no file to read a
        # schema from, so read back with the frame's own.
        return self.read(name, df.schema).select(*df.columns)

    def append(self, df: DataFrame, name: str, part: str | None = None) -> DataFrame:
        """Add ``df`` to the table and return what was written.

        A ``part`` appended again replaces what it held.
        """
        folder = self._write(df, name)
        with self.change():
            parts = self.versions.tables().get(name, {})
            self.versions.set(name, {**parts, part or folder: folder})
        return self.spark.read.schema(df.schema).parquet(self.path(folder))

    def put_dates(self, df: DataFrame, name: str, column: str, add: bool = False) -> list[str]:
        """Replace the dates of ``column`` that ``df`` has rows for, or ``add`` to them.

        Returns these dates.  All rows of a replaced date must be in ``df``.
        """
        folder = self._write(df, name, column)
        found = [d.split("=")[1] for d in self.versions.folders(folder) if d.startswith(f"{column}=")]
        new = {f"{date}/{folder}" if add else date: f"{folder}/{column}={date}" for date in found}
        with self.change():
            self.versions.set(name, {**self.versions.tables().get(name, {}), **new})
        return found

    def superseded(self) -> list[str]:
        """Folders of versioned tables that the latest version no longer reads.

        Remove them when no reader of an earlier version is left.
        """
        tables = self.versions.tables()
        used = {"/".join(folder.split("/")[:3]) for parts in tables.values() for folder in parts.values()}
        written = (f"_data/{name}/{inner}" for name in self.versions.folders("_data")
                   for inner in self.versions.folders(f"_data/{name}"))
        return sorted(self.path(folder) for folder in written if folder not in used)

    def overwrite_partitions(self, df: DataFrame, name: str,
                             partition_by: list[str]) -> None:
        """Replace the partitions present in ``df`` in place and keep all others.

        ``df`` must not be a lazy read of the partitions it replaces; pass a
        materialised copy (see :meth:`stage`).
        """
        (_rebalanced(df, partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def ensure_tables(self, tables: dict[str, StructType]) -> list[str]:
        """Create each missing table empty with its schema; existing tables
        are left alone.  Readers then work before the first load.  Returns
        the names created."""
        created = [name for name in tables if not self.exists(name)]
        with self.change():
            for name in created:
                self.replace(self.spark.createDataFrame([], tables[name]), name)
        return created

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a scratch table and return the stored copy.

        Used before rewriting a table that ``df`` was computed from, and to
        cut long lineage so a lost executor recomputes from stored files.
        """
        df.write.mode("overwrite").parquet(self.path(f"_scratch/{name}"))
        self._made.add(name)
        return self.staged(name, df.schema)

    def staged(self, name: str, schema: StructType | str) -> DataFrame:
        """The stored copy that :meth:`stage` wrote under ``name``."""
        return self.read(f"_scratch/{name}", schema)

    def is_staged(self, name: str) -> bool:
        """Whether a scratch table exists and was written to its end."""
        return self.exists(f"_scratch/{name}/_SUCCESS")

    def drop_staged(self, name: str) -> None:
        """Remove a scratch table, if this store object wrote it."""
        if name in self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(f"_scratch/{name}"))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(name)
