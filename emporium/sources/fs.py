"""Small file-system helpers over Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, which is what
the published table sets need for listing versions and writing manifests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Name, length and modification time of every file at or below a path."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    files, stamps = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        stamps.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(stamps)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see all of it or none of it."""
    fs, final = _resolve(spark, path)
    jvm = spark.sparkContext._jvm
    temp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}")
    fs.mkdirs(final.getParent())
    out = fs.create(temp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(temp, final):
        fs.delete(temp, False)
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _resolve(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
