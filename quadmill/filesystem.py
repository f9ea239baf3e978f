"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = re.compile(
    r"(?s)\{path=(.*?); isDirectory=(true|false)(?:; length=([0-9]+))?"
)


class FileEntry(NamedTuple):
    path: str
    is_directory: bool
    length: int


class FileSystem:
    """Wrapper around the Hadoop file systems configured for a Spark session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._commons = self._jvm.org.apache.commons.lang3

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[FileEntry]:
        """List the files and directories matching a Hadoop glob, fetching all results in a single Py4J call."""
        fs, hadoop_path = self._resolve(pattern)
        status_text = self._commons.ArrayUtils.toString(fs.globStatus(hadoop_path))
        return [
            FileEntry(path, is_dir == "true", int(length or 0))
            for path, is_dir, length in _FILE_STATUS_PATTERN.findall(status_text)
        ]

    def scan(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        """Run ``reader.load(paths)``, passing all paths to the JVM in a single Py4J call."""
        java_paths = self._commons.StringUtils.splitByWholeSeparator(
            "\0".join(paths), "\0"
        )
        return DataFrame(reader._jreader.load(java_paths), self._spark)

    def copy(self, source: str, target: str) -> None:
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *self._resolve(source), *self._resolve(target), False, self._conf
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists.

        With concurrent writers, this is only guaranteed on file systems where rename does not overwrite, such as HDFS.
        """
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")


class TemporaryDirectory(FileSystem):
    """A uniquely named directory under ``parent``. This package never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark)
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = self._resolve(self.path)
        fs.delete(hadoop_path, True)
