"""Shared storage utilities for Spark jobs and for tasks that open individual files."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_LONGEST_NAME = 180
# Markers that percent-encoding never produces: a padding prefix and a separator for split segments.
_PADDING = "%-"
_CONTINUED = "%~/"
_NEEDS_PADDING = re.compile(r"|[._].*|.*\.parquet")
_LOCATION = re.compile(r"(?s)(\w+):(?://([^/]*))?(.*)")
# Renames are metadata-only on these file systems. An object store would copy the files serially.
_RENAMING_SCHEMES = ("file", "hdfs")
# Cache file systems so that a task connects to each store only once.
_FILESYSTEMS: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists, without expanding globs."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return subfolder names, or an empty list if the folder is missing. For small listings."""
    filesystem, hadoop_path = _resolve(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def get_content_summary(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    filesystem, hadoop_path = _resolve(spark, folder)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def can_rename(spark: SparkSession, source: str, target: str) -> bool:
    """Return whether both paths share a file system that supports metadata-only renames."""
    source_uri, target_uri = (
        _resolve(spark, path)[0].getUri() for path in (source, target)
    )
    return source_uri.equals(target_uri) and source_uri.getScheme() in _RENAMING_SCHEMES


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, raising `OSError` on failure."""
    filesystem, hadoop_path = _resolve(spark, source)
    try:
        succeeded = filesystem.rename(hadoop_path, _resolve(spark, target)[1])
    except Py4JJavaError as error:
        raise OSError(error.java_exception.toString()) from error
    if not succeeded:
        raise OSError(f"Cannot move {source} to {target}")


def make_empty_file(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted on application exit. It must not already exist."""
    filesystem, hadoop_path = _resolve(spark, f"{parent}/{name}")
    if filesystem.exists(hadoop_path) or not filesystem.mkdirs(hadoop_path):
        raise FileExistsError(f"Cannot make the new folder {hadoop_path}")
    filesystem.deleteOnExit(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new timestamped staging folder and delete it when the context exits."""
    name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    folder = make_temporary_folder(spark, parent, name)
    try:
        yield folder
    finally:
        filesystem, hadoop_path = _resolve(spark, folder)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)


def without_globs(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def encode_object_key(key: str) -> str:
    """Encode an object key as a relative path that cannot escape its root and is visible to Spark.

    Ordinary keys are unchanged. Keys are untrusted input, though, and may contain '..', empty or
    very long segments, colons, or names that Spark treats as hidden. `decode_object_key` is the
    inverse.
    """
    encoded_segments = []
    for segment in key.split("/"):
        encoded = quote(segment, safe=" +()[]=,&'")
        if _NEEDS_PADDING.fullmatch(encoded):
            encoded = _PADDING + encoded
        chunks = [
            encoded[i : i + _LONGEST_NAME]
            for i in range(0, len(encoded), _LONGEST_NAME)
        ]
        encoded_segments.append((_CONTINUED + _PADDING).join(chunks))
    return "/".join(encoded_segments)


def decode_object_key(path: Column) -> Column:
    """Recover the object key from a relative path produced by `encode_object_key`."""
    return percent_decode(F.regexp_replace(path, f"{_CONTINUED}|{_PADDING}", ""))


def relative_uri(root: str, file_uri: Column) -> Column:
    """Return a URI such as `_metadata.file_path` relative to a qualified `root`, still encoded."""
    root_uri = F.substring_index(file_uri, "/", root.count("/") + 1)
    return F.substr(file_uri, F.length(root_uri) + 2)


def percent_decode(path: Column) -> Column:
    """Percent-decode a path, preserving any '+' that the URL decoder would turn into a space."""
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and a path within it. For use in tasks."""
    scheme, authority, path = _LOCATION.fullmatch(qualified_path).groups("")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    if (uri := f"{scheme}://{authority}/") not in _FILESYSTEMS:
        _FILESYSTEMS[uri] = fs.FileSystem.from_uri(uri)
    filesystem, base_path = _FILESYSTEMS[uri]
    return filesystem, base_path.rstrip("/") + path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
