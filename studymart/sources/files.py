"""Read and write small marker files on any file system Spark is configured for."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, to support HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(path)
        self._fs = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(folder_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _text(self, file_path) -> str:
        stream = self._fs.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_all(self, pattern: str) -> list[str]:
        """Read all files matching a glob, in name order."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [self._text(match.getPath()) for match in matches]

    def read_last(self, pattern: str) -> str | None:
        """Read the last file by name that matches a glob, or return None if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        return self._text(matches[len(matches) - 1].getPath()) if matches else None

    def read(self, name: str) -> str | None:
        """Read a file, or return None if it does not exist."""
        return (
            self._text(self._child(name))
            if self._fs.exists(self._child(name))
            else None
        )

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths matching a glob."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._child(pattern)) or []
        ]

    def hidden_entries(self) -> list[str]:
        """Return the relative paths of folders and non-empty files that Spark's readers ignore."""
        hidden_paths, glob_prefix = [], ""
        while self._fs.globStatus(self._child(f"{glob_prefix}*")):
            for entry in self._fs.globStatus(self._child(f"{glob_prefix}[_.]*")):
                name = entry.getPath().getName()
                is_hidden = name != "_SUCCESS" and (
                    name.startswith(".") or "=" not in name
                )
                if is_hidden and (entry.isDirectory() or entry.getLen()):
                    hidden_paths.append(
                        entry.getPath().toString().removeprefix(f"{self.path}/")
                    )
            glob_prefix += "*/"
        return hidden_paths

    def create(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise FileExistsError if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it when the context exits."""
        temp_path = self._child(f"work-{uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)
