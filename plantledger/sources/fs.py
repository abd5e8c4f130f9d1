"""File-system checks through the cluster's Hadoop file system (local, HDFS or object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def modification_time(spark: SparkSession, path: str) -> int | None:
    """Latest modification time (ms) of a file or of all files below a folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return int(status.getModificationTime())
    latest, files = int(status.getModificationTime()), fs.listFiles(hpath, True)
    while files.hasNext():
        latest = max(latest, int(files.next().getModificationTime()))
    return latest


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly in a folder, skipping hidden and marker files."""
    fs, hpath = _fs_and_path(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders directly in a folder, skipping hidden ones."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(status.getPath().toString() for status in fs.listStatus(hpath)
                  if status.isDirectory() and not status.getPath().getName().startswith(("_", ".")))
