"""Small file operations on any storage that Spark reads, by path or URI."""

from __future__ import annotations

import uuid

from pyspark import SparkContext


def _located(path: str):
    jvm = SparkContext._active_spark_context._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(SparkContext._active_spark_context._jsc.hadoopConfiguration()), location


def exists(path: str) -> bool:
    files, location = _located(path)
    return files.exists(location)


def is_file(path: str) -> bool:
    files, location = _located(path)
    return files.exists(location) and files.getFileStatus(location).isFile()


def names(path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    files, location = _located(path)
    return [s.getPath().getName() for s in files.listStatus(location)] if files.exists(location) else []


def read_text(path: str) -> str | None:
    """The whole of a small file, or None if it does not exist."""
    files, location = _located(path)
    if not files.exists(location):
        return None
    stream = files.open(location)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(path: str, text: str) -> None:
    """Write a small file whole, replacing an earlier one; parent folders are made."""
    files, location = _located(path)
    written = location.suffix(f".{uuid.uuid4().hex}.new")
    stream = files.create(written, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not files.rename(written, location):  # some stores do not rename onto an existing file
        files.delete(location, False)
        files.rename(written, location)


def move(source: str, target: str) -> None:
    """Move a file by one rename; its folder is made, and a file that has already arrived is left as it is."""
    files, location = _located(source)
    _, destination = _located(target)
    if files.exists(destination):
        return
    files.mkdirs(destination.getParent())
    if not files.rename(location, destination):
        raise OSError(f"cannot move {source} to {target}")


def size(path: str) -> int:
    """Bytes of all files in a folder; none if it does not exist."""
    files, location = _located(path)
    return files.getContentSummary(location).getLength() if files.exists(location) else 0
