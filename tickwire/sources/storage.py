"""Small file-system checks on table and checkpoint folders.

They go through Hadoop's FileSystem API of the running session, so they work for any
folder Spark can write (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds something besides hidden entries."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_spark_metadata"))


def entries(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names in a folder, each with whether it is a folder; none if there is no such folder."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return {}
    return {status.getPath().getName(): status.isDirectory() for status in fs.listStatus(hpath)}


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def drop_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job made for itself in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Create a small text file; refuses to replace an existing one unless told to."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
