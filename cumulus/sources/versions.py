"""Versions of a store's tables, switched all at once.

Written files never change.  A version lists the folders that make up each table, in
one small file; writing that file is the switch.  Readers therefore see a whole run's
result or nothing of it, and a run that dies leaves only folders that no version
lists.  Started again, it works from the last version and writes new folders, so
nothing of an earlier attempt can come back.

One run at a time may change a store; a second one fails at its switch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

Tables = dict[str, dict[str, str]]      # table, part of it, folder in the store


class ConflictError(RuntimeError):
    """Raised when another run changed the store first."""


class Versions:
    def __init__(self, spark: SparkSession, root: str):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self.root = root
        self._changed: Tables | None = None

    def _path(self, name: str = ""):
        path = self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)
        return path.getFileSystem(self._conf), path

    def exists(self, name: str) -> bool:
        """Whether the store has a file or folder of that name."""
        files, path = self._path(name)
        return files.exists(path)

    def folders(self, name: str) -> list[str]:
        """The names inside a folder of the store."""
        files, path = self._path(name)
        return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []

    def _latest(self) -> tuple[int, Tables]:
        numbers = [int(n[:-5]) for n in self.folders("_versions") if n[:-5].isdigit()]
        if not numbers:
            return 0, {}
        files, path = self._path(f"_versions/{max(numbers):09}.json")
        stream = files.open(path)
        try:
            return max(numbers), json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def tables(self) -> Tables:
        """The tables as this run sees them: the latest version and its own changes."""
        return self._latest()[1] if self._changed is None else self._changed

    @contextmanager
    def change(self) -> Iterator[None]:
        """Everything set inside becomes visible at the end, or never on an error.

        A change inside another is part of it.
        """
        if self._changed is not None:
            yield
            return
        number, before = self._latest()
        self._changed = dict(before)
        try:
            yield
            if self._changed != before:
                self._switch(number + 1, self._changed)
        finally:
            self._changed = None

    def set(self, table: str, parts: dict[str, str]) -> None:
        """Make ``parts`` the folders of ``table``."""
        with self.change():
            self._changed[table] = parts

    def _switch(self, number: int, tables: Tables) -> None:
        files, draft = self._path(f"_versions/draft-{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        final = self._path(f"_versions/{number:09}.json")[1]
        if files.exists(final) or not files.rename(draft, final):
            raise ConflictError(f"another run wrote version {number} of {self.root}")
