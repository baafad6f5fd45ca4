"""File utilities built on the Hadoop FileSystem API, so that they work wherever Spark can write."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system containing ``root``. All methods take full paths."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        return self._system.isDirectory(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.is_folder(path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file. Fails if the path already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()
