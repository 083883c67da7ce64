"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, for readers that treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder that may not exist yet. All methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = (
            self._fs.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )

    def _resolve(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    def exists(self, rel_path: str = "") -> bool:
        return self._fs.exists(self._resolve(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(rel_path))
        )

    def size(self, rel_path: str) -> int:
        """Return the total size in bytes of a file or subfolder, or zero if it does not exist."""
        return (
            self._fs.getContentSummary(self._resolve(rel_path)).getLength()
            if self.exists(rel_path)
            else 0
        )

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [self._relative(status) for status in matches or []]

    def walk(self) -> Iterator[tuple[str, datetime]]:
        """Recursively yield each file's path and UTC modification time, skipping names that Spark treats as hidden."""
        files = self._fs.listFiles(self._resolve(""), True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                yield self._relative(file), datetime(1970, 1, 1) + timedelta(
                    milliseconds=file.getModificationTime()
                )

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(self.path).lstrip("/")

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._resolve(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._resolve(rel_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make(self, rel_path: str) -> None:
        self._fs.mkdirs(self._resolve(rel_path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
        source_path = self._resolve(source)
        target_path = self._resolve(target)
        if self.exists(target):
            raise FileExistsError(target_path.toString())
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(source_path, target_path):
            raise OSError(
                f"Could not rename {source_path.toString()} to {target_path.toString()}"
            )
        # If a concurrent writer created the target after the check, Hadoop moves the source into it instead of failing.
        if self.exists(f"{target}/{source_path.getName()}"):
            raise FileExistsError(target_path.toString())
