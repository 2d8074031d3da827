"""Small file-system checks through Hadoop's FileSystem API (any URI: file, hdfs, s3a)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; an error when nothing is there."""
    fs, hpath = _path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, as the catalog writes locations."""
    fs, hpath = _path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; an error when it exists."""
    fs, hpath = _path(spark, path)
    fs.create(hpath, False).close()


def data_files(spark: SparkSession, path: str, until: int | None = None) -> list[str]:
    """Parquet files under ``path``, of those changed by ``until`` (epoch milliseconds) when given."""
    fs, hpath = _path(spark, path)
    found, files = [], fs.listFiles(hpath, True) if fs.exists(hpath) else None
    while files is not None and files.hasNext():
        status = files.next()
        name = status.getPath().toString()
        if name.endswith(".parquet") and (until is None or status.getModificationTime() <= until):
            found.append(name)
    return found


def remove_file(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.delete(hpath, False)
