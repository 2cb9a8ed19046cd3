"""Import a folder of fetched feed files into the snapshot table.

File names follow ``YYYY-MM-DDTHH:MM:SS-{source}.xml`` and so contain
colons, which Hadoop paths (and with them Spark's ``binaryFile`` and text
readers) parse as a URI scheme; a whole-file scan also drops zero-byte
files.  So only the names are listed, on the driver, and the bytes are read
by executors with plain file I/O in ``mapInPandas``, a bounded number of
files per task.  The folder must be visible to every executor (a shared
mount on a cluster).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.session import local_path
from feedmart.sources.tables import FEED_SNAPSHOTS

FILES_PER_TASK = 256


def _reader(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, stamps, bodies = [], [], []
            for name in batch["file_name"]:
                path = os.path.join(folder, name)
                with open(path, "rb") as fh:
                    body = fh.read()
                mtime = int(os.stat(path).st_mtime)
                names.append(name)
                stamps.append(dt.datetime.fromtimestamp(mtime, dt.timezone.utc))
                bodies.append(body)
            yield pd.DataFrame({"file_name": names, "stored_ts": pd.to_datetime(stamps, utc=True),
                                "body": bodies})
    return read


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regular file of ``folder``: ``file_name, stored_ts, body`` (bytes unchanged)."""
    root = local_path(folder)
    names = sorted(e.name for e in os.scandir(root) if e.is_file())
    listing = spark.createDataFrame([(n,) for n in names], "file_name string")
    parts = max(1, -(-len(names) // FILES_PER_TASK))
    return (listing.repartition(parts, "file_name")
            .mapInPandas(_reader(root), FEED_SNAPSHOTS)
            .withColumn("stored_ts", F.date_trunc("second", "stored_ts")))


def new_snapshots(imported: DataFrame, stored: DataFrame) -> DataFrame:
    """Imported files whose name is not stored yet."""
    return imported.join(stored.select("file_name"), "file_name", "left_anti")
