"""File operations via the Hadoop FileSystem API, so they work on any file system Spark supports."""

from pyspark.sql import SparkSession

MAX_LISTED_FILES = 1_000


class Location:
    """A file or directory path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def is_smaller_than(self, limit: int) -> bool:
        """Return whether the total size is under ``limit`` bytes; False if the listing cap is reached."""
        files = self._files.listFiles(self._path, True)
        total_bytes = 0
        for _ in range(MAX_LISTED_FILES):
            if total_bytes >= limit or not files.hasNext():
                return total_bytes < limit
            total_bytes += files.next().getLen()
        return False

    def touch(self) -> None:
        """Create an empty file."""
        self._files.create(self._path).close()

    def rename(self, name: str) -> None:
        """Rename this file within its parent directory."""
        target = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), name
        )
        if not self._files.rename(self._path, target):
            raise OSError(f"could not rename {self.path} to {name}")

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this directory for deletion on JVM exit. It must already exist."""
        self._files.deleteOnExit(self._path)
