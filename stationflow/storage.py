"""Where jobs write their tables, and how they cut long lineages.

Jobs write to a shared folder that every executor can reach.  By default that
is a ``stationflow`` folder under the cluster's ``spark.checkpoint.dir``; a
caller can pass its own folder instead.  Nothing is written to a machine-local
temporary folder: on a cluster such a folder is not visible to other nodes and
disappears with a lost executor.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder to write to")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder the one used by ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job under the shared root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "stationflow", job, run_id)


#: Whether Spark deletes the shuffle files of a query when it ends, not when it forgets the query.
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder.

    Unlike a local checkpoint this survives the loss of the executor that
    computed it.  With ``free_shuffles`` the shuffled data behind it, which nothing
    needs any more, is deleted at once, so that large rows don't stay on disk twice.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if not free_shuffles:
        return df.checkpoint(eager=True)
    before = spark.conf.get(FREE_SHUFFLES_CONF, None)
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new query, which heeds the setting
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES_CONF)
        else:
            spark.conf.set(FREE_SHUFFLES_CONF, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the cluster's file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def content_mark(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and last change of a file or folder; differs once files come or go."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return (summary.getLength(), summary.getFileCount(),
            fs.getFileStatus(p).getModificationTime())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder, sorted; empty when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` that a Spark write finished (holding ``_SUCCESS``)."""
    return [d for d in list_children(spark, folder)
            if path_exists(spark, os.path.join(folder, d, "_SUCCESS"))]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically enough for a commit marker (create, then rename)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        return
    fs.rename(tmp, p)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def kept(spark: SparkSession, job: str, state: tuple, build: Callable[[str], object]) -> str:
    """The folder that ``build`` wrote for this state of its input, in this or an earlier session.

    ``build`` is called with a fresh folder only if there is none yet.  A small marker names
    the folder once it is whole, so one left by a failed run is never taken.
    """
    name = hashlib.sha256(repr(state).encode()).hexdigest()[:24]
    marker = os.path.join(checkpoint_root(spark), "stationflow", "kept", job, name)
    if read_marker(spark, marker) is None:
        path = job_dir(spark, job)
        build(path)
        write_marker(spark, marker, path)
    return read_marker(spark, marker)
