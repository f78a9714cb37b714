"""File utilities built on the session's Hadoop file systems. Not used for table data."""

import json
import os
import re
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters that Spark escapes as %XX in partition paths, and its placeholder for empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: str) -> str:
    """Return the escaped Hive-style partition directory name for `column` and `value`."""
    escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", value)
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def partition_value(path: Column | str, column: str) -> Column:
    """Extract the partition value of `column` from a file path, or null if it is absent."""
    escaped = F.nullif(F.regexp_extract(path, f".*/{column}=([^/]*)/", 1), F.lit(""))
    unescaped = F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    return F.when(escaped == _HIVE_DEFAULT_PARTITION, "").otherwise(
        F.coalesce(unescaped, escaped)
    )


def join(base_dir: str, *segments: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([base_dir.rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    """Convert a location to a Hadoop `Path`."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a location."""
    path = hadoop_path(spark, location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that it resolves the same way on every node."""
    return resolve(spark, location)[1].toString()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local file system path, or None if the location's scheme is not `file`."""
    uri = resolve(spark, location)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    if location.startswith("file:/"):
        # Without its native library, Hadoop spawns a process for each local directory it creates.
        os.makedirs(location.removeprefix("file:"), exist_ok=True)
    else:
        file_system, path = resolve(spark, location)
        file_system.mkdirs(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def last_glob_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path by name that matches a glob pattern, or None if nothing matches."""
    matches = _glob(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, path = resolve(spark, pattern)
    return file_system.globStatus(path) or []


def read_record(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read a JSON record, or return None if the file doesn't exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_record(spark: SparkSession, location: str, record: dict[str, Any]) -> None:
    """Write a JSON record atomically, raising `FileExistsError` instead of overwriting."""
    file_system, path = resolve(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")
