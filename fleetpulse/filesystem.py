"""Minimal file utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = ""):
        return self._new_path(f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, as reported by Spark's file sources."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files at or under `name`."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        prefix_length = len(self.qualified) + 1
        return sorted(
            status.getPath().toString()[prefix_length:]
            for status in self._glob(pattern)
        )

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists.

        Concurrent calls are mutually exclusive only on file systems where rename does not overwrite, such as HDFS.
        """
        temp_path = self._new_path(self._at(name).getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class UniqueFolder(Folder):
    """A uniquely named folder under `parent`. It is private to its creator, so it is safe to `discard`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def publish_as(self, name: str) -> None:
        """Rename the folder within its parent, raising `FileExistsError` if the target already exists."""
        target = self._new_path(self._at().getParent(), name)
        self._fs.mkdirs(self._at())
        if self._fs.exists(target) or not self._fs.rename(self._at(), target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def discard(self) -> None:
        self._fs.delete(self._at(), True)


class TempFolder(UniqueFolder):
    """A temporary folder that is deleted on `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "fleetpulse-")
        self._fs.mkdirs(self._at())
        self._fs.deleteOnExit(self._at())

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._at())
        super().discard()
