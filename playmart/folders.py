"""Directory operations on any file system Spark supports: local, HDFS or an object store."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path that is resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        """The parent directory."""
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def locate(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` objects for this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.locate()
        return file_system.exists(path)

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        file_system, path = self.locate()
        file_system.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        file_system, path = self.locate()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file in the directory (non-recursive)."""
        file_system, path = self.locate()
        entries = file_system.listStatus(path)
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(".parquet")
        ]

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        file_system, path = (self / name).locate()
        file_system.createNewFile(path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        file_system, path = self.locate()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories created by this run."""
        file_system, path = self.locate()
        file_system.deleteOnExit(path)

    def absolute(self) -> "Folder":
        """Return a fully qualified `Folder`, with a scheme and an absolute path."""
        file_system, path = self.locate()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, matching how Spark reports file paths."""
        return self.absolute().locate()[1].toUri().toString()
