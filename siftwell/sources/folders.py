"""Folder operations on the Hadoop file system that Spark resolves for a path."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self._path, name))

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its path."""
        stream = self._file_system.create(self._hadoop_path(self._path, name))
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri}/{name}"

    def read_file(self, name: str) -> bytes:
        """Read a small file, returning empty bytes if it does not exist."""
        if not self.has(name):
            return b""
        stream = self._file_system.open(self._hadoop_path(self._path, name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the pattern, relative to this folder."""
        matches = (
            self._file_system.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.uri)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._path, target
        ):
            raise OSError(f"could not move {self.uri} to {path}")
        self._path, self.uri = target, path


class ScratchFolder(Folder):
    """A uniquely named temporary folder. Only this type supports deletion, as it cannot contain unrelated data."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "siftwell-scratch"
    ):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def write(self, df: DataFrame) -> None:
        """Write Parquet without dictionary encoding, which would nearly double write time for short-lived files."""
        df.write.option("parquet.enable.dictionary", "false").parquet(self.uri)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
