"""Version folders of stored tables, and where a source table lies."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_path(target: str) -> str:
    stamp = f"{time.time_ns():020d}"
    return f"{target.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version folders of a stage, oldest first."""
    p, fs = _fs(spark, target)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def latest_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return versions[-1] if versions else None


def mark_committed(spark: SparkSession, version_path: str) -> None:
    """Marks a version folder written by several writers as complete."""
    p, fs = _fs(spark, f"{version_path.rstrip('/')}/_SUCCESS")
    fs.create(p, False).close()


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def source_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """The newest version of an ingested source, or else the delivered file of that name."""
    return latest_version(spark, f"{source_dir.rstrip('/')}/{name}") or table_path(source_dir, name)
