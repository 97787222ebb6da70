"""File system utilities for any Hadoop-compatible storage that Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list the data files under ``paths``. Files are only opened if ``content`` is selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )


class SharedPath:
    """A path on a Hadoop file system, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location for every reader."""
        return self._file_system.makeQualified(self._path).toString()

    def make_new_folder(self) -> None:
        """Create the directory. Raise ``FileExistsError`` if the path already exists."""
        if self.exists():
            raise FileExistsError(f"{self._text} already exists")
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        """Write the file atomically. Raise ``FileExistsError`` if the path already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"{self._text} already exists")


class TemporaryFolder(SharedPath):
    """A randomly named temporary directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/keyloom-scratch-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_new_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
