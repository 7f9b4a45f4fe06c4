"""Where jobs write, and small file-system helpers.

Jobs write under a *warehouse* folder: the ``flowpulse.warehouse`` setting, else
``<spark.checkpoint.dir>/flowpulse``.  On a cluster that folder must be shared
storage; only a local-mode session without either setting falls back to a new
local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running flowpulse jobs on a cluster")
    local = tempfile.mkdtemp(prefix="flowpulse-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def warehouse(spark: SparkSession) -> str:
    configured = spark.conf.get("flowpulse.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/flowpulse"


# Folders created by this process; only paths inside them may be deleted.
_CREATED_FOLDERS: set[str] = set()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job run's tables."""
    folder = f"{warehouse(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
    _CREATED_FOLDERS.add(folder)
    return folder


def new_staging_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for intermediate rows of one step."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/flowpulse-staging/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED_FOLDERS.add(folder)
    return folder


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder created by this process, or a path inside one (Hadoop file
    system, any scheme); any other path is refused."""
    if not any(path == folder or path.startswith(folder + "/") for folder in _CREATED_FOLDERS):
        raise PermissionError(f"refusing to delete {path}: not inside a folder created by this run")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def list_partitions(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of a partition column present as folders of a table this run wrote."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            out.append(name.split("=", 1)[1])
    return sorted(out)
