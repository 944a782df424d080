"""Filesystem helpers for operations that Spark's readers and writers do not cover; also usable inside tasks."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

Partition = tuple[str, ...]

CHUNK_BYTES = 1 << 20

# Spark's placeholder for a null or empty partition value, and the characters it escapes in other values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\[\\\]^{]""")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` using Spark's Hadoop configuration, so Spark and this module resolve it to the same file."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", uri)
    if not remote_match:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    scheme, authority, path = remote_match.groups()
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def _get_file_type(uri: str) -> fs.FileType:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    return _get_file_type(uri) != fs.FileType.NotFound


def is_file(uri: str) -> bool:
    """Return whether ``uri`` exists and is a file."""
    return _get_file_type(uri) == fs.FileType.File


def list_children(uri: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    return sorted(
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def get_file_size(uri: str) -> int:
    """Return the file size in bytes, or 0 if the file does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).size or 0


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield a file's content in chunks of at most ``CHUNK_BYTES``."""
    with open_file(uri) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def read_bytes(uri: str) -> bytes:
    """Read a small file fully into memory."""
    return b"".join(read_chunks(uri))


def list_visible_files(directory: str) -> list[fs.FileInfo]:
    """Recursively list the files under ``directory``, excluding those that Spark treats as hidden."""
    filesystem, path = _resolve_filesystem(directory)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, recursive=True, allow_not_found=True)
    )
    return [
        entry
        for entry in entries
        if entry.is_file and not entry.base_name.startswith((".", "_"))
    ]


def fingerprint(directory: str) -> str:
    """Return a digest that changes when a visible file anywhere under ``directory`` is added, rewritten or removed."""
    _, path = _resolve_filesystem(directory)
    listing = sorted(
        (entry.path.removeprefix(path), entry.size, entry.mtime_ns)
        for entry in list_visible_files(directory)
    )
    return hashlib.sha256(repr(listing).encode()).hexdigest()


@contextmanager
def create_file(uri: str, exclusive: bool = False) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and commit it to ``uri`` only once the write completes.

    If ``exclusive``, raise ``FileExistsError`` instead of overwriting a file that exists at commit time. A hard
    link makes this atomic on local and mounted disks; other stores check for the file before moving.
    """
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.pending-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if exclusive and isinstance(filesystem, fs.LocalFileSystem):
            os.link(temp_path, path)
        elif exclusive and exists(uri):
            raise FileExistsError(uri)
        else:
            filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def write_bytes(uri: str, content: bytes, exclusive: bool = False) -> None:
    """Write a small file atomically."""
    with create_file(uri, exclusive) as stream:
        stream.write(content)


@contextmanager
def working_folder(parent: str, label: str = "working") -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    temp_dir = f"{parent}/{label}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_filesystem(temp_dir)
    filesystem.create_dir(path)
    try:
        yield temp_dir
    finally:
        filesystem.delete_dir(path)


def get_partition_path(
    root: str, columns: Sequence[str], values: Sequence[object]
) -> str:
    """Return the Hive-style ``column=value`` partition path that Spark expects under ``root``."""
    escaped = (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        for value in values
    )
    return "/".join(
        [
            root,
            *(
                f"{name}={value or _HIVE_DEFAULT_PARTITION}"
                for name, value in zip(columns, escaped)
            ),
        ]
    )


def list_partitions(root: str, columns: Sequence[str]) -> list[Partition]:
    """Return the values of every partition under ``root`` as tuples of strings."""
    if not columns:
        return [()] if exists(root) else []
    partitions = []
    for name in list_children(root):
        column, _, value = name.partition("=")
        if column == columns[0]:
            value = "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            partitions += [
                (value, *rest)
                for rest in list_partitions(f"{root}/{name}", columns[1:])
            ]
    return partitions
