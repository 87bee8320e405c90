"""Session settings and the shared work folder.

Jobs that write intermediate or result tables (upserts, stream sinks and
checkpoints, lineage cuts) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage.  The library
never picks a machine-local folder on its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "feedloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder already given to
    ``SparkContext.setCheckpointDir``) and makes sure DataFrame checkpoints use
    it.  On a cluster it raises when neither is set, since a job cannot survive
    executor loss without shared storage; a local session gets a fresh local
    folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running feedloom jobs"
            )
        # A single-machine session has no shared storage to name: use a fresh local folder.
        configured = tempfile.mkdtemp(prefix="feedloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder for one job's tables under the shared checkpoint folder.

    With ``unique`` each call returns a fresh folder, so a result is never
    written over a path that another job may still be reading.
    """
    root = checkpoint_root(spark).rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    return f"{root}/feedloom/{leaf}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
