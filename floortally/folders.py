"""Small-file I/O and directory listings on the file system Spark is configured for."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory accessed through Spark's Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.address: str = self._files.makeQualified(self._path(path)).toString()

    def create(self) -> str:
        """Create the directory if needed and return its fully qualified path."""
        self._files.mkdirs(self._path(self.address))
        return self.address

    def holds(self, name: str) -> bool:
        """Check whether the directory contains an entry with this name."""
        return self._files.exists(self._path(self.address, name))

    def names(self) -> list[str]:
        """List the names of the directory's direct children."""
        dir_path = self._path(self.address)
        if not self._files.exists(dir_path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path(self.address)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(self.address, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self.address, f"_{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(self.address, name)):
            raise OSError(f"Could not create {name} in {self.address}.")


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths out of the JVM."""
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame, max_files: int) -> int | None:
    """Return the total size in bytes of the input files of ``df``, or None if there are none.

    With more than ``max_files`` files, the size is extrapolated from a sample of that many.
    """
    sampled_files, file_count = _sample_input_files(df, max_files)
    if not file_count:
        return None
    return (
        sum(Folder(df.sparkSession, file).size() for file in sampled_files)
        * file_count
        // len(sampled_files)
    )


def estimate_input_rows(df: DataFrame, max_files: int) -> int:
    """Estimate the row count of the Parquet input files of ``df``, sampling as in :func:`input_bytes`.

    Only the footers are read. Files in other formats have no Parquet footer and count as empty.
    """
    sampled_files, file_count = _sample_input_files(df, max_files)
    if not file_count:
        return 0
    # Escape special characters, since Spark treats each path as a glob pattern.
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in sampled_files
    ]
    footer_reader = df.sparkSession.read.schema(StructType()).options(
        recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    return (
        footer_reader.parquet(*escaped_paths).count() * file_count // len(sampled_files)
    )


def has_small_input(df: DataFrame, max_files: int, max_bytes: int) -> bool:
    """Check whether ``df`` is file-backed and its input is within ``max_files`` and ``max_bytes``."""
    return (
        0 < count_input_files(df) <= max_files
        and input_bytes(df, max_files) <= max_bytes
    )


def _sample_input_files(df: DataFrame, max_files: int) -> tuple[list[str], int]:
    """Return up to ``max_files`` evenly spaced input files of ``df`` and the total file count."""
    files = df._jdf.inputFiles()
    file_count = len(files)
    sample_size = min(file_count, max_files)
    return [
        unquote(files[i * file_count // sample_size]) for i in range(sample_size)
    ], file_count
