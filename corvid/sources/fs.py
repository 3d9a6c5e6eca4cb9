"""Small file-system queries through Hadoop's FileSystem, for any URI scheme."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to a new file at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of every file under ``path``.

    Two equal fingerprints mean the files were not rewritten in between. Spark
    lists the files as a table, without their content, so only one row comes
    back however many there are.
    """
    if not exists(spark, path):
        return f"{path}:missing"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return ":".join(map(str, files.agg(F.count("*"), digest).first()))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")
