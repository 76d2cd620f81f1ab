"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is in a local or mounted folder, not in a store of its own."""
    return _fs_path(spark, path)[0].getUri().getScheme() == "file"


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file (recursively)."""
    if not exists(spark, path):
        return False
    fs, hpath = _fs_path(spark, path)
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def child_numbers(spark: SparkSession, path: str, name: str, require_data: bool = True) -> list[int]:
    """Numbers N of the ``name=N`` sub-folders of ``path``, ascending; empty when none.

    With ``require_data`` only folders holding a data file count (one listing per folder).
    """
    if not exists(spark, path):
        return []
    fs, hpath = _fs_path(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        child = status.getPath().getName()
        if status.isDirectory() and child.startswith(f"{name}=") and child[len(name) + 1:].isdigit():
            if not require_data or has_files(spark, status.getPath().toString()):
                out.append(int(child[len(name) + 1:]))
    return sorted(out)


def matching_numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The different numbers N of the ``name=N`` folders that match a path ``pattern``, ascending."""
    fs, hpath = _fs_path(spark, pattern)
    return sorted({int(status.getPath().getName().rpartition("=")[2]) for status in fs.globStatus(hpath) or ()})
