"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


#: Files that a task of a partitioned write keeps open at once; rows of further partitions are sorted first.
OPEN_FILES = 100


@contextmanager
def files_kept_open(spark: SparkSession, files: int = OPEN_FILES) -> Iterator[None]:
    """Partitioned writes inside keep a file open per partition value.

    By default a task sorts all its rows by partition before it writes them, and
    so holds them in memory or spills them.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def use_utc(spark: SparkSession) -> None:
    """All shop times are UTC; dates and hours are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def in_utc(when: dt.datetime) -> dt.datetime:
    """A zone-aware time; one without a zone is taken as UTC, wherever the process runs."""
    return when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by the jobs, staging data and streaming checkpoints all live
    below it, so that they outlive a lost executor and are visible to every
    node. A session without the setting is refused rather than falling back to
    a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/clickflow/{label}-{uuid.uuid4().hex[:12]}"


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (via the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names below ``path`` that begin with ``prefix``; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if n.startswith(prefix)]


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` below ``path`` that were written to the end, in order."""
    return sorted(int(n[len(prefix):]) for n in subfolders(spark, path, prefix) if path_exists(spark, f"{path}/{n}/_SUCCESS"))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job wrote itself earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def sql_string(value: str) -> str:
    """Quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
