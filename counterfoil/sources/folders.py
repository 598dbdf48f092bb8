"""Small-file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. `name` arguments are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of `name`."""
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the fully qualified root URI, as resolved by Spark, for use by other libraries."""
        return (
            self._system.makeQualified(self._hadoop_path(self.root))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """List the entry names directly under a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        ]

    def is_file(self, name: str) -> bool:
        """Return whether an existing path is a file rather than a directory."""
        return self._system.getFileStatus(self._locate(name)).isFile()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        target = self._locate(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            error_type = FileExistsError if self._system.exists(target) else OSError
            raise error_type(f"Could not create {self.path(name)}")

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


class TemporaryFolder(Folder):
    """A uniquely named subdirectory that is deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def hand_over(self, name: str, target: str) -> None:
        """Move a subdirectory to `target` with a single rename. Raises FileExistsError if `target` exists."""
        target_path = self._hadoop_path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        if not self._system.rename(self._locate(name), target_path):
            raise OSError(f"Could not create {target}")

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._hadoop_path(self.root), True)
