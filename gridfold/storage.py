"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. No method deletes or overwrites a file."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark data sources report it."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def contains(self, file_uri: str) -> bool:
        """Return whether a file URI from ``DataFrame.inputFiles`` is under this directory, at any depth."""
        return self._to_path(unquote(file_uri)).toString().startswith(f"{self.uri()}/")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory rather than a regular file."""
        return self._files.isDirectory(self._below("."))

    def holds(self, name: str) -> bool:
        """Return whether the directory has a file or subdirectory with this name."""
        return self._files.exists(self._below(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List a subdirectory, excluding hidden entries such as ``_SUCCESS``. The list is empty if it doesn't exist."""
        dir_path = self._below(subdir)
        if not self._files.exists(dir_path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._below(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._below(f".{uuid.uuid4().hex}")
        target_path = self._below(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _below(self, name: str):
        return self._to_path(f"{self.path}/{name}")
