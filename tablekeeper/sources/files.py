"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
    fs, hadoop_path = locate(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, glob_path = locate(
        spark, re.sub(r"[][{}*?]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def numbered(number: int) -> str:
    """Return the zero-padded JSON file name for a sequence number."""
    return f"{number:012d}.json"


def last_number(spark: SparkSession, folder: str, known: int = 0) -> int:
    """Return the highest sequence number in a folder of consecutively :func:`numbered` files, or 0 if there are none.

    Uses exponential search, starting from a number ``known`` to exist or otherwise from 1. The folder is listed
    only if no number is known and file 1 is missing.
    """

    def exists(number: int) -> bool:
        fs, path = locate(spark, f"{folder}/{numbered(number)}")
        return fs.exists(path)

    if not known and not exists(1):
        file_names = map(posixpath.basename, matching(spark, folder, "*.json"))
        return max((int(name.removesuffix(".json")) for name in file_names), default=0)
    step = 1
    while exists(known + step):
        known, step = known + step, 2 * step
    while step := step // 2:
        if exists(known + step):
            known += step
    return known


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if the target exists."""
    fs, target_path = locate(spark, f"{folder}/{name}")
    _, temp_path = locate(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise (FileExistsError if fs.exists(target_path) else OSError)(
            f"cannot create {folder}/{name}"
        )
