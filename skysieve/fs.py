"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI scheme Spark can read (local, HDFS, object stores),
which plain ``os.path`` cannot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path``, sorted; empty when it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)
                  if status.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def content_mark(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of the files directly at ``path``: equal while its content is."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}"
                  for s in fs.listStatus(hpath))
