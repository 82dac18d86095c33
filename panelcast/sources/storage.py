"""Small filesystem helpers over Hadoop's FileSystem, so paths may be local or remote."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; creation of the file is the commit point."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file unless the path exists; whether this call made it.

    The file appears with its whole text, and of several jobs that try at once only
    one succeeds. This needs a file system that renames in one step, as HDFS does.
    """
    part = f"{path}.{uuid.uuid4().hex}.part"
    write_marker(spark, part, text)
    fs, source = _fs(spark, part)
    try:
        if fs.getScheme() != "file":
            return not exists(spark, path) and bool(fs.rename(source, _fs(spark, path)[1]))
        local = [str(_fs(spark, p)[1].toUri().getPath()) for p in (part, path)]
        os.link(*local)  # a local rename would replace the other job's file
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(source, False)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path; callers pass only what they made in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short hash of the paths and the sizes and modification times of the files under them."""
    import hashlib

    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        parts.append(path.rstrip("/"))
        if not fs.exists(p):
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:12]
