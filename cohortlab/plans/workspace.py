"""Where jobs keep the tables they write for reuse.

Intermediate tables (the balanced sample, the experiment orders) are written
once under the cluster's shared checkpoint folder and read back, which both
cuts lineage and lets every report reuse them.  The folder comes from the
session (``spark.checkpoint.dir``); only a local-mode session without one gets
a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster shares between executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="cohortlab-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, e.g. a commit record; an existing file is never replaced.

    The text is written under another name first, so a marker is either whole or not there.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    _, unfinished = _fs_path(spark, f"{p.getParent().getParent()}/_unfinished/{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.mkdirs(p.getParent())
    if not fs.rename(unfinished, p):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, p = _fs_path(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_version() -> str:
    """A unique folder name that sorts by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Record ``name`` as published in ``folder``; readers take the last published name."""
    write_marker(spark, f"{folder}/_published/{name}", text)


def latest_record(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """Name and text of the last published version that has a text."""
    for name in reversed(list_names(spark, f"{folder}/_published")):
        text = read_marker(spark, f"{folder}/_published/{name}")
        if text:
            return name, text
    return None


def latest_published(spark: SparkSession, folder: str) -> str | None:
    names = list_names(spark, f"{folder}/_published")
    return names[-1] if names else None


def input_state(spark: SparkSession, *paths: str) -> str:
    """The paths, sizes and modification times of all files in or below ``paths``, as one key.

    A path that is a file is asked for directly.  Below folders one Spark job lists the files and adds them
    up, whatever their number; empty files don't count there, as they hold no rows.
    """
    known, folders = [], []
    for path in paths:
        fs, p = _fs_path(spark, path)
        status = fs.getFileStatus(p)
        if status.isFile():
            known.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        else:
            folders.append(path)
    if folders:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
        file = F.xxhash64("path", "length", "modificationTime")
        known += files.agg(F.count("*"), F.bit_xor(file), F.sum(F.shiftright(file, 24))).first()
    return table_key(*known)


def table_key(*parts: object) -> str:
    return hashlib.sha1("\x1f".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet into the new folder ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def reuse_or_write(spark: SparkSession, folder: str, build) -> DataFrame:
    """Read the table published in ``folder``; if there is none yet, build, write and publish it first.

    Every write goes to a new folder of its own, so an interrupted one is never read and nothing is replaced.
    """
    version = latest_published(spark, folder)
    if version is None:
        version = new_version()
        build().write.parquet(f"{folder}/{version}")
        publish(spark, folder, version)
    return spark.read.parquet(f"{folder}/{version}")
