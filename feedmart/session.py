"""Session settings the jobs rely on, and the shared folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job needs: UTC day boundaries and strict arithmetic.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Settings that help at scale; applied only when the session leaves them unset.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows can hold whole documents or feed bodies, so batches for Python stay small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


_SHIPPED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a session someone else built."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``feedmart`` importable in the Python workers of this application.

    The pandas steps run on executors; like ``--py-files``, the package is
    zipped once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="feedmart-pkg-")
    archive = os.path.join(out_dir, "feedmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach.  Only when the session names none (a local run
    or a test) is a fresh local folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
    local = tempfile.mkdtemp(prefix="feedmart-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = ["configure", "shared_dir", "run_dir", "local_path", "is_local"]
