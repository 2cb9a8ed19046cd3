"""Versioned Parquet tables with publish-on-success and idempotent appends.

Plain Parquet has no transactions, so each table is a sequence of
immutable folders plus a commit log:

* ``<root>/<table>/v-<seq>/``       a full version (overwrite)
* ``<root>/<table>/a-<key>/``       an appended segment, keyed for idempotence
* ``<root>/_log/``                  one small row per commit, written last

A table's current content is its latest version plus the segments appended
after it.  Data is written before its log row, so readers never see a
half-written version, and a failed job publishes nothing.  An input folder
that must stay untouched is registered as a table's first version by path.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_cache: list | None = None

    # -- commit log -------------------------------------------------------
    def _log(self) -> list:
        if self._log_cache is None:
            try:
                rows = (self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
                        .orderBy("seq").collect())
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._log_cache = rows
        return self._log_cache

    def _commit(self, table: str, kind: str, path: str, key: str | None) -> None:
        self._commit_many([(table, kind, path, key)])

    def _commit_many(self, items: list[tuple]) -> None:
        seq = time.time_ns()
        rows = [(t, k, p, key, seq + i) for i, (t, k, p, key) in enumerate(items)]
        entry = self.spark.createDataFrame(rows, LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self._log_cache = None

    def entries(self, table: str) -> list:
        return [r for r in self._log() if r.table_name == table]

    # -- reads ------------------------------------------------------------
    def has(self, table: str) -> bool:
        return bool(self.entries(table))

    def current(self, table: str) -> list:
        """Log rows of the table's latest version and of the segments appended after it."""
        current: list = []
        for r in self.entries(table):
            current = [r] if r.kind == "version" else [*current, r]
        return current

    def paths(self, table: str) -> list[str]:
        """Folders making up the table's current content."""
        return [r.path for r in self.current(table)]

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        paths = self.paths(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def current_version_path(self, table: str) -> str | None:
        versions = [r.path for r in self.entries(table) if r.kind == "version"]
        return versions[-1] if versions else None

    # -- writes -----------------------------------------------------------
    def register(self, tables: dict[str, str]) -> None:
        """Use existing Parquet datasets, unchanged, as the tables' first versions."""
        todo = [(t, "version", p, None) for t, p in tables.items() if not self.has(t)]
        if todo:
            self._commit_many(todo)

    def write_version(self, table: str, df: DataFrame, key: str | None = None) -> str:
        """Write ``df`` as the table's new full version and publish it, with a note in ``key``."""
        path = f"{self.root}/{table}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._commit(table, "version", path, key)
        return path

    def append(self, table: str, df: DataFrame, key: str) -> bool:
        """Append ``df`` under ``key`` once; a replay of the same key changes nothing.

        A crash between the data write and the log row leaves an unpublished
        folder, which the replay overwrites.
        """
        if any(r.kind == "append" and r.key == key for r in self.entries(table)):
            return False
        path = f"{self.root}/{table}/a-{key}"
        df.write.mode("overwrite").parquet(path)
        self._commit(table, "append", path, key)
        return True

    def append_together(self, frames: dict[str, DataFrame], key: str) -> None:
        """Append to several tables under one new key, and publish all at once."""
        paths = {table: f"{self.root}/{table}/a-{key}" for table in frames}
        for table, df in frames.items():
            df.write.mode("overwrite").parquet(paths[table])
        self._commit_many([(table, "append", path, key) for table, path in paths.items()])


def open_store(spark: SparkSession, root: str, tables_dir: str | None = None,
               tables: list[str] | None = None) -> TableStore:
    """A store whose tables start as the Parquet datasets of ``tables_dir``."""
    from feedmart.sources.tables import SCHEMAS, table_path

    store = TableStore(spark, root)
    if tables_dir is not None:
        store.register({name: table_path(tables_dir, name) for name in tables or list(SCHEMAS)})
    return store


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


__all__ = ["TableStore", "open_store", "read_back"]
