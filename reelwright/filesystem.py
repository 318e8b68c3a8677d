"""Small-file and directory operations on Hadoop file systems (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._path_class(self / name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fail if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fail if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(name)
        self._fs.deleteOnExit(self._entry(name))
        return self / name
