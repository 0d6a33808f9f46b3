"""Stored stages: each write replaces the stage as a whole.

A stage lives in a folder; every write goes to a new version sub-folder and is
visible once Spark has committed it (``_SUCCESS``).  Readers take the newest
committed version, so a rerun replaces the stage whole, a failed write never
exposes half a table, and no earlier file is ever deleted by the writer.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prognos.session import store_dir
from prognos.sources.versions import _fs, committed_versions, latest_version, mark_committed, new_version_path, source_location


def inputs_tag(spark: SparkSession, paths: list[str]) -> str:
    """Short name for the present state of the given files: it changes when a file is added, resized or rewritten."""
    seen = []
    for path in paths:
        p, fs = _fs(spark, path)
        for st in (fs.listStatus(p) if fs.exists(p) else []):
            seen.append(f"{st.getPath()} {st.getLen()} {st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def current_root(spark: SparkSession, source_dir: str, store: str | None = None) -> str:
    """Folder of everything derived from the present readouts and labels; changed source files start a new one."""
    tag = inputs_tag(spark, [source_location(spark, source_dir, t) for t in ("operational_readouts", "time_to_event")])
    return f"{store or store_dir(spark, source_dir)}/training/{tag}"


def table_replace(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  verify=None, built_from: str | None = None) -> str:
    """Writes ``df`` as the new version of stage ``target``; returns its path.

    ``built_from`` is kept with the version: the ``inputs_tag`` of what it was made from, see ``is_current``.

    With ``verify``, the version is written without its commit marker, the
    stored copy is passed to ``verify`` (which raises to reject it), and only
    then is the version marked committed, so readers never see a rejected table.
    """
    path = new_version_path(target)
    w = df.write.mode("errorifexists").format(fmt)
    if verify is not None:
        w = w.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    if verify is not None:
        spark = df.sparkSession
        verify(spark.read.format(fmt).load(path))
        mark_committed(spark, path)
    if built_from is not None:
        p, fs = _fs(df.sparkSession, f"{path}/_built_from_{built_from}")
        fs.create(p, False).close()
    return path


def is_current(spark: SparkSession, target: str, built_from: str) -> bool:
    """Whether the newest version of a stage was made from inputs in this state."""
    path = latest_version(spark, target)
    if path is None:
        return False
    p, fs = _fs(spark, f"{path}/_built_from_{built_from}")
    return fs.exists(p)


def table_scan(spark: SparkSession, target: str, columns: list[str] | None = None,
               fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Reads the newest committed version of a stage, whole or projected."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no stored stage at {target}")
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    df = r.load(path)
    return df.select(*columns) if columns else df


def stage_exists(spark: SparkSession, target: str) -> bool:
    return latest_version(spark, target) is not None
