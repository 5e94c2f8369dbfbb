"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        unqualified_path = self._hadoop.Path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def child_names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last child in sort order that matches a glob pattern, or None if there is no match."""
        matches = self._fs.globStatus((self / pattern)._path)
        return (
            Location(self._spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_path = self._hadoop.Path(self._path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def new_temporary_folder(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary directory under this path."""
        temp_dir = TemporaryFolder(self._spark, f"{self}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir


class TemporaryFolder(Location):
    """A temporary directory owned by this process, deleted on exit or by calling ``discard``."""

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
