"""Small-file utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, addressed by its fully qualified ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(location).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        return [
            status.getPath().toString().removeprefix(self / "")
            for status in self._glob(pattern)
        ]

    def count(self, pattern: str) -> int:
        """Count the paths that :meth:`find` would return, without fetching them from the JVM."""
        return len(self._glob(pattern))

    def _glob(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._hadoop_path(self / pattern)) or []

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or folder unless the target exists. Return whether the rename succeeded."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        self._files.mkdirs(target.getParent())
        return not self._files.exists(target) and self._files.rename(source, target)
