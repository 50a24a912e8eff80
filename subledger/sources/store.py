"""Versioned snapshot store on Parquet.

Parquet has no UPDATE or DELETE and two writes are never atomic together, so
every change is written as a new version holding all tables of that step
(for instance the new subscriber snapshot and its audit rows). Each attempt
at a version writes into its own folder and becomes visible only when its
commit marker is written last; readers take the newest committed version.
A crashed attempt leaves a folder that nothing reads and nothing deletes,
and a retry writes beside it, so no write ever replaces existing files. A
single writer per store is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_MARKER = "_commit"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Committed versions and their metadata, read from the markers once;
        # with a single writer, commits through this object keep it current.
        self._versions: dict[int, dict] | None = None

    def _version_dir(self, version: int) -> str:
        return f"{self.root}/v{version:09d}"

    def _table_dir(self, version: int, table: str) -> str:
        meta = self.versions()[version]
        source = int(meta.get("_links", {}).get(table, version))
        return f"{self._version_dir(source)}/{self.versions()[source]['_attempt']}/{table}"

    def commits(self) -> DataFrame | None:
        """All committed versions with their metadata, or None when empty."""
        try:
            return self.spark.read.schema("version long, meta string").json(f"{self.root}/v*/{_MARKER}-*")
        except AnalysisException:
            return None

    def versions(self) -> dict[int, dict]:
        if self._versions is None:
            commits = self.commits()
            rows = [] if commits is None else commits.collect()
            self._versions = {int(r["version"]): json.loads(r["meta"]) for r in rows}
        return self._versions

    def latest(self) -> tuple[int, dict] | None:
        """(version, metadata) of the newest committed version."""
        versions = self.versions()
        if not versions:
            return None
        newest = max(versions)
        return newest, versions[newest]

    def has_version(self, version: int) -> bool:
        return version in self.versions()

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        """A table of a committed version (the newest by default), following
        links to the earlier version that holds an unchanged table."""
        if version is None:
            head = self.latest()
            if head is None:
                return None
            version = head[0]
        return self._scan(table, [self._table_dir(version, table)])

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        """The rows under ``paths`` with every column that the newest version
        declares for the table: files written before a column was added hold
        none, and their rows have NULL there."""
        rows = self.spark.read.parquet(*paths)
        added = self.latest()[1].get("_columns", {}).get(table, {})
        missing = [f"`{name}` {dtype}" for name, dtype in added.items() if name not in rows.columns]
        if not missing:
            return rows
        schema = rows.schema
        for field in T.StructType.fromDDL(", ".join(missing)):
            schema = schema.add(field)
        return self.spark.read.schema(schema).parquet(*paths)

    def add_column(self, table: str, name: str, dtype: str) -> int:
        """A version in which ``table`` has one more column, NULL on every row.
        All tables are linked, so nothing stored is written again."""
        head, meta = self.latest()
        return self.commit({}, unchanged={t: head for t in (*meta["_tables"], *meta.get("_links", {}))}, columns={table: {name: dtype}})

    def read_all(self, table: str) -> DataFrame | None:
        """The union of ``table`` over every committed version (for tables
        that each step appends to, such as audit rows). Attempts that never
        committed are not read."""
        paths = [self._table_dir(v, table) for v, meta in sorted(self.versions().items())
                 if table not in meta.get("_links", {})]
        return self._scan(table, paths) if paths else None

    def appended(self, table: str) -> DataFrame | None:
        """The union of ``table`` over the versions that ``append`` wrote and
        that no later one has taken in: about as many as the number of
        versions has binary digits."""
        paths, version = [], max(self.versions(), default=-1)
        while version >= 0:
            paths.append(self._table_dir(version, table))
            version = int(self.versions()[version]["_since"]) - 1
        return self.spark.read.parquet(*paths) if paths else None

    def append(self, tables: dict[str, DataFrame], fold, meta: dict | None = None, first: dict[str, DataFrame] | None = None) -> int:
        """Add rows to growing tables as one version, taking in earlier ones.

        Version n (from 1) holds the rows of as many versions as the largest
        power of two that divides n. So reads meet few versions however many
        steps there were, and each row is written again at most once for every
        doubling. ``fold(name, rows)`` drops rows that newer ones replace.
        ``first`` are tables that the first version writes and later ones link."""
        head = self.latest()
        version = 0 if head is None else head[0] + 1
        since = version & (version + 1)
        older, at = {name: [] for name in tables}, version - 1
        while at >= since:
            for name, parts in older.items():
                parts.append(self._table_dir(at, name))
            at = int(self.versions()[at]["_since"]) - 1
        joined = {name: fold(name, rows.unionByName(self.spark.read.schema(rows.schema).parquet(*older[name]))) if older[name] else rows
                  for name, rows in tables.items()}
        if head is None:
            joined |= first or {}
        return self.commit(joined, (meta or {}) | {"_since": since}, version, {} if head is None else {name: head[0] for name in first or {}})

    def commit(self, tables: dict[str, DataFrame], meta=None, version: int | None = None,
               unchanged: dict[str, int] | None = None, columns: dict[str, dict[str, str]] | None = None) -> int:
        """Write every table of one step, then publish them with a marker.

        A table may be given as a function of a reader of the tables written
        before it in the same step, so later tables build on earlier ones
        without recomputing them. ``meta`` is a dict, or a function that
        receives that reader and returns the dict (for figures known only
        after the write, such as the highest id issued). ``unchanged`` maps
        tables that this step leaves as they were to the version holding
        them; they are linked, not rewritten. ``columns`` declares columns
        that tables have from now on, with their types; rows of earlier
        versions then read as NULL there. Returns the version number.
        Committing a version that already has a marker is refused, so a
        replayed step can never publish twice.
        """
        if version is None:
            head = self.latest()
            version = 0 if head is None else head[0] + 1
        elif self.has_version(version):
            raise ValueError(f"version {version} is already committed")
        attempt = uuid.uuid4().hex
        folder = f"{self._version_dir(version)}/{attempt}"

        def written(name: str) -> DataFrame:
            return self.spark.read.parquet(f"{folder}/{name}")

        for name, df in tables.items():
            if callable(df):
                df = df(written)
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        if callable(meta):
            meta = meta(written)
        meta = dict(meta or {})
        meta["_attempt"] = attempt
        meta["_tables"] = list(tables)
        declared = dict(self.latest()[1].get("_columns", {})) if self.versions() else {}
        for table, added in (columns or {}).items():
            declared[table] = declared.get(table, {}) | added
        if declared:
            meta["_columns"] = declared
        if unchanged:
            versions = self.versions()
            meta["_links"] = {t: int(versions.get(v, {}).get("_links", {}).get(t, v)) for t, v in unchanged.items()}
        marker = self.spark.createDataFrame([(version, json.dumps(meta, sort_keys=True))], "version long, meta string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self._version_dir(version)}/{_MARKER}-{attempt}")
        self.versions()[version] = meta
        return version
