"""Spark session settings and shared folders.

Jobs read two locations from the session: ``spark.checkpoint.dir`` (a folder
shared by the cluster, where lineage is cut) and ``spark.prognos.store.dir``
(where stored stages, models and metrics live; defaults to a ``prognos-store``
folder inside the checkpoint folder).  Only a local-mode session that names
neither gets folders of its own under the machine's temporary directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from prognos import __version__

STORE_CONF = "spark.prognos.store.dir"


def build_session(master: str | None = None, app_name: str = "prognos", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UI off)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _local_root(spark: SparkSession) -> str | None:
    if not spark.sparkContext.master.startswith("local"):
        return None
    root = os.path.join(tempfile.gettempdir(), f"prognos-{os.getuid()}")
    os.makedirs(root, exist_ok=True)
    return root


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        local = _local_root(spark)
        if local is None:
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by all executors")
        configured = os.path.join(local, "checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder for stored stages; one sub-folder per library version and source folder when given.

    Keying by version means a newer release never reuses stages, models or
    stream state written by an older one.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None) or _local_root(spark)
        if not base:
            raise RuntimeError(f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder")
        root = base.rstrip("/") + "/prognos-store"
    if source_dir is None:
        return root
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/v{__version__}/{tag}"
