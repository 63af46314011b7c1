"""Stored tables as folders of Parquet files and a log of versions.

Every write goes to a new folder that nobody reads yet.  It becomes part of a
table when the next *version* names it: one small file that lists the folders
of all tables.  Several tables therefore change together or not at all, no
data are moved or copied, a half-written load is never seen, and earlier versions
stay readable.  A table may start from an existing Parquet dataset (its
*base*), which is never written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.workspace import list_children, read_text, rename_path, write_text


class TableStore:
    """Named tables under ``root``, each optionally on top of a base dataset.

    Writers may run at the same time where the file system refuses to rename
    onto an existing file; elsewhere there may be one.
    """

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})

    def latest_version(self) -> int:
        """Number of the newest version; 0 before the first write."""
        names = [n for n in list_children(self.spark, f"{self.root}/_versions") if n.endswith(".json")]
        return max((int(n.removesuffix(".json")) for n in names), default=0)

    def _tables(self, version: int | None = None) -> dict[str, dict]:
        number = self.latest_version() if version is None else version
        return json.loads(read_text(self.spark, self._version_file(number))) if number else {}

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:08d}.json"

    def _table(self, name: str, version: int | None = None) -> dict:
        return self._tables(version).get(name) or {"base": self.bases.get(name), "parts": {}}

    def table_versions(self, name: str) -> list[int]:
        """The versions that changed a table, oldest first; 0 stands for the base it started from."""
        versions, last = [], {"base": None, "parts": {}}
        for number in range(self.latest_version() + 1):
            table = self._table(name, number)
            if table != last:
                versions.append(number)
                last = table
        return versions

    def parts(self, name: str) -> list[str]:
        """Names of the parts appended since the table was last replaced."""
        return sorted(self._table(name)["parts"])

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(
        self, name: str, schema: T.StructType, exclude_prefix: str | None = None, version: int | None = None
    ) -> DataFrame:
        """All rows of a table, in its newest or a given earlier version.

        ``exclude_prefix`` leaves out parts whose name starts with it, so a
        retried step can recompute what it appends without seeing its own
        earlier attempt.
        """
        table = self._table(name, version)
        parts = [p for n, p in sorted(table["parts"].items()) if exclude_prefix is None or not n.startswith(exclude_prefix)]
        if not (table["base"] and parts):
            return self._read([p for p in (table["base"], *parts) if p], schema)
        # Scanned apart: among the many small files of appended parts, Spark would pack the base into few tasks.
        return self._read([table["base"]], schema).unionByName(self._read(parts, schema))

    def read_appended(self, name: str, schema: T.StructType, prefix: str = "") -> DataFrame:
        """Only the rows appended since the table was last replaced, in parts named with ``prefix``."""
        return self._read([p for n, p in sorted(self._table(name)["parts"].items()) if n.startswith(prefix)], schema)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` into a new folder that belongs to no table yet."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(
        self, replaced: Mapping[str, str] | None = None, appended: Mapping[str, tuple[str, str]] | None = None
    ) -> int:
        """Make staged folders part of their tables, all at once; the new version's number.

        ``replaced`` has the folder of a table's whole new content, ``appended``
        a part's name and folder; a part of that name is replaced.
        """
        while True:
            number = self.latest_version()
            tables = self._tables(number)
            for name, path in (replaced or {}).items():
                tables[name] = {"base": path, "parts": {}}
            for name, (part, path) in (appended or {}).items():
                table = tables.setdefault(name, {"base": self.bases.get(name), "parts": {}})
                table["parts"][part] = path
            draft = f"{self.root}/_versions/{uuid.uuid4().hex}.draft"
            write_text(self.spark, draft, json.dumps(tables))
            try:
                rename_path(self.spark, draft, self._version_file(number + 1))
                return number + 1
            except FileExistsError:
                continue  # another writer was faster; build on its version

    def commit(self, name: str, staged: str, part: str | None = None) -> str:
        """Add a staged folder to table ``name`` as one part; a given part name makes that idempotent."""
        self.publish(appended={name: (part or f"part-{uuid.uuid4().hex[:16]}", staged)})
        return staged

    def append(self, name: str, df: DataFrame, part: str | None = None) -> str:
        """Write ``df`` and add it to the table as one part."""
        return self.commit(name, self.stage(df), part)

    def write_snapshot(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the whole new content of the table."""
        path = self.stage(df)
        self.publish(replaced={name: path})
        return path
