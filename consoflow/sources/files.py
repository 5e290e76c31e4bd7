"""File-system checks through Hadoop's FileSystem API, so that local disks,
HDFS and object stores behave the same."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Files that a task keeps open while it writes a split table; it sorts only the rows of further splits.
_OPEN_SPLITS = 128


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark's file sources name files under it."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists).

    Spark's output committer moves task files into the folder and writes the
    marker only when the whole job commits, so a folder without the marker
    is missing or partly written.
    """
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith(("_", "."))]


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of every file under ``path``, sorted."""
    fs, p = _fs_path(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` (one metadata operation on the file system)."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def unsorted_splits(spark: SparkSession) -> Iterator[None]:
    """Write tables split by a column without sorting their rows by it first.

    A task with more rows than fit in memory would put them all on disk to sort
    them. Here it keeps a file open for each of its splits instead.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(_OPEN_SPLITS))
    try:
        yield
    finally:
        spark.conf.set(name, before)
