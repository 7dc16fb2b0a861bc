"""Read and write explicitly named files from Spark tasks.

I/O goes through the PyArrow filesystems: ``file``, ``hdfs``, ``s3`` (or ``s3a``), ``gs`` and
``abfs``. Writes are atomic and idempotent, so a retried task simply overwrites the file
from its previous attempt.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from floortally.folders import Folder

# Object stores have no directories or native rename, but their uploads are already atomic.
_OBJECT_STORE_SCHEMES = ("s3", "gcs")


def resolve_base_uri(spark: SparkSession, base_path: str) -> str:
    """Return the URI prefix for relative paths. A bare path resolves to Spark's default filesystem, not local disk."""
    uri = (
        base_path
        if base_path.endswith("://")
        else Folder(spark, base_path).address.rstrip("/") + "/"
    )
    return re.sub(r"^s3[an]:", "s3:", uri)


class FileStore:
    """Per-task access to files under a URI from :func:`resolve_base_uri`. A path's first segment may be a bucket."""

    def __init__(self, base_uri: str):
        self._base = base_uri
        self._folders: dict[str, tuple[fs.FileSystem, str]] = {}
        self._created: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file exists at ``path``."""
        filesystem, full_path = self._locate(path)
        return filesystem.get_file_info(full_path).is_file

    def open(self, path: str) -> pa.NativeFile:
        """Open the file for random-access reads."""
        filesystem, full_path = self._locate(path)
        return filesystem.open_input_file(full_path)

    def read_text(self, path: str) -> str:
        """Read the entire file as UTF-8 text."""
        with self.open(path) as file:
            return file.read().decode()

    def write(self, path: str, content: bytes | pa.Buffer) -> None:
        """Atomically write ``content`` to ``path``, overwriting any existing file."""
        filesystem, full_path = self._locate(path)
        is_atomic = filesystem.type_name in _OBJECT_STORE_SCHEMES
        with (
            filesystem.open_output_stream(full_path, compression=None)
            if is_atomic
            else self.create(path)
        ) as stream:
            stream.write(content)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file, and move that file to ``path`` on success."""
        filesystem, full_path = self._locate(path)
        parent_dir = posixpath.dirname(full_path)
        if (
            filesystem.type_name not in _OBJECT_STORE_SCHEMES
            and parent_dir not in self._created
        ):
            filesystem.create_dir(parent_dir)
            self._created.add(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, full_path)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a path below {self._base}.")
        parent_dir, file_name = posixpath.split(path)
        if parent_dir not in self._folders:
            self._folders[parent_dir] = fs.FileSystem.from_uri(
                quote(self._base + parent_dir, safe="/:@")
            )
        filesystem, resolved_dir = self._folders[parent_dir]
        return filesystem, posixpath.join(resolved_dir, file_name)
